from pyspark.sql import functions as F
from distresskit.plans import modeling
from distresskit.session import materialize
from distresskit.sources import reports
from distresskit.sources.reports import ingest_reports


def _raw(spark):
    """Made-up rows in four partitions, each with the number of its partition as company."""
    rows = [(j % 3, j, str(j / 7), 0) for j in range(40)]
    rows += rows[:5] + [(1, 1, "8.5", 0), (None, 3, "1.5", 1), (None, 3, "1.5", 1), (3, None, "?", 1)]
    return spark.createDataFrame(rows, "horizon int, id bigint, Attr1 string, class int").repartition(4)


def test_only_reports_loaded_twice_are_shuffled(spark):
    raw = materialize(_raw(spark), "raw").withColumn("company_id", F.spark_partition_id())
    raw = raw.where("horizon is not null")
    found = ingest_reports(raw, ["Attr1"], ("company_id",), in_place=True).withColumn("place", F.spark_partition_id())
    stayed = found.where("id >= 5").agg(F.count("*"), F.count_if(F.col("place") == F.col("company_id"))).first()
    assert tuple(stayed) == (35, 35)


def test_reports_are_the_same_however_repeated_rows_are_found(spark, monkeypatch):
    raw = materialize(_raw(spark), "raw")

    def found(in_place: bool) -> list:
        return sorted(map(repr, ingest_reports(raw, ["Attr1"], (), in_place=in_place).collect()))

    assert found(True) == found(False) and len(found(True)) == 43
    monkeypatch.setattr(reports, "REPEATED_KEYS", 1)
    assert found(True) == found(False)


def test_preparation_writes_the_ratios_once(spark, sf0001, monkeypatch):
    written = []
    monkeypatch.setattr(modeling, "materialize", lambda df, job: written.append(job) or materialize(df, job))
    modeling.prepare(spark, sf0001)
    assert written == ["labelled_reports"]


def test_cached_training_input_is_released(spark, sf0001):
    with modeling.model_input(spark, sf0001) as data:
        assert data.train.is_cached and data.test.is_cached
    assert not data.train.is_cached and not data.test.is_cached
