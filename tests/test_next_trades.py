"""Orders matched to later trades over two streams, stopped and started again, on made-up rows."""

from datetime import datetime

from tests.test_plans import plan_text
from tickbars.session import scratch_path
from tickbars.streaming.orders import next_trades

REQUEST = "req_id long, received_at timestamp, op string, uid string, body string"
MESSAGE = "topic string, partition int, offset long, ticker string, ts timestamp, price decimal(19,3), volume int, reason string"


def at(text):
    return datetime.fromisoformat(f"2024-03-04 {text}")


def test_orders_look_only_at_trades_of_their_time(spark):
    root = scratch_path(spark, "next_plan")
    for name, schema in (("requests", REQUEST), ("messages", MESSAGE)):
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}")
    codes = [spark.createDataFrame([(c,)], "code string") for c in ("VXAM", "RUB")]
    plan = plan_text(next_trades(spark.readStream.schema(REQUEST).parquet(f"{root}/requests"),
                                 spark.readStream.schema(MESSAGE).parquet(f"{root}/messages"), *codes), "simple")
    joins = [line for line in plan.splitlines() if "StreamingSymmetricHashJoin" in line]
    assert len(joins) == 1 and "_look_at" in joins[0].split("]")[0] and "_stretch" in joins[0].split("]")[1]
