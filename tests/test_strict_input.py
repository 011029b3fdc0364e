"""Odd but possible input that must not pass as valid, and outputs that must add up over runs."""

from pyspark.sql import functions as F

from tickbars.functions.ids import UUID_TEXT, normalize_uid
from tickbars.functions.json_bodies import int_field, is_one_object, number_field, parse_body
from tickbars.operators.messages import judge_values
from tickbars.plans import io_jobs
from tickbars.session import scratch_path
from tickbars.sources.files import path_part

UID = "0a1b2c3d-0a1b-0a1b-0a1b-0a1b2c3d4e5f"


def test_only_one_whole_json_object_counts(spark):
    texts = ['{"a":1}', ' {"a":{"b":2}} \n', '{}', '{"a":1} x', "{'a':1}", '{"a":1},"x":{}', '[1]', '3', '', None, '{"a":1}{']
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    assert [r.ok for r in rows.select("k", is_one_object(F.col("t")).alias("ok")).orderBy("k").collect()] == [True] * 3 + [False] * 8


def test_messages_are_read_as_they_are_written(spark):
    tick = '{"tickerType":"VXAM","time":"2024-03-04 10:00:00","last":{"value":%s,"currency":"RUB"},"volume":%s%s}'
    cases = [("1.5", "4", "", None), ("1.5", "4", ',"x":1,"x":{"y":2}', None), ("1.5", '"4"', "", None), ("1.5", '"+4"', "", "bad_volume"),
             ("1.5", '" 4"', "", "bad_volume"), ("1.5", '"4."', "", "bad_volume"), ("1.5", '"4\\n"', "", "bad_volume"),
             ("1.0000000000000000000001", "4", "", "bad_price"), ('"1.0000000000000000000001"', "4", "", "bad_price"),
             ("1.5000000000000000000000", "4", "", None), ("15e-1", "4", "", None), ("1500", "4", "", None), ('"15000e-4"', "4", "", None),
             ('"1e-4"', "4", "", "bad_price"), ("0", "4", "", None), ("1.5", "4", '},"end":{"z":1', "bad_json")]
    messages = spark.createDataFrame([(k, tick % case[:3]) for k, case in enumerate(cases)], "k int, value string")
    codes = lambda code: spark.createDataFrame([(code,)], "code string")
    judged = judge_values(messages, codes("VXAM"), codes("RUB")).orderBy("k").collect()
    assert [r.reason for r in judged] == [case[3] for case in cases]
    assert [str(r.price) for r in judged if not r.reason] == ["1.500"] * 3 + ["1.500", "1.500", "1500.000", "1.500", "0.000"]


def test_request_bodies_may_repeat_a_field(spark):
    body = '{"tickerType":"VXAM","note":1,"volume":3,"note":2}'
    row = spark.createDataFrame([(body,)], "t string").select(int_field(parse_body(F.col("t")), "volume").alias("n")).first()
    assert row.n == 3


def test_number_texts_follow_the_json_form(spark):
    rows = spark.createDataFrame([('{"value":"%s"}' % t,) for t in ("5", "+5", "12,5", "1.25", " 5", "5\\n")], "t string")
    got = [r.n for r in rows.select(number_field(parse_body(F.col("t")), "value").alias("n")).collect()]
    assert [None if n is None else float(n) for n in got] == [5.0, None, None, 1.25, None, None]


def test_a_uid_ends_with_its_last_digit(spark):
    row = spark.createDataFrame([(UID, UID + "\n")], "a string, b string").select(
        F.col("a").rlike(UUID_TEXT), F.col("b").rlike(UUID_TEXT), normalize_uid(F.col("b"))).first()
    assert tuple(row) == (True, False, UID)


def test_plus_signs_stay_in_file_names(spark):
    assert spark.range(1).select(path_part(F.lit("file:///x/A+B%20c.csv"))).first()[0] == "/x/A+B c.csv"


def test_tables_without_valid_ticks_read_back_empty(spark):
    folder = scratch_path(spark, "tables")
    spark.sql("select 'a.csv' as source, 1L as line_no, 'no tick' as line, timestamp'2024-03-04' as landed_at") \
        .write.parquet(f"{folder}/tick_lines.parquet")
    spark.sql("select 'VXAM' as code").write.parquet(f"{folder}/stock_codes.parquet")
    assert io_jobs.store_ticks(spark, folder).count() == io_jobs.store_bars(spark, folder).count() == 0
    assert io_jobs.backfill(spark, folder).count() == 0
