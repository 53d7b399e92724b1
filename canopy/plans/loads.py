"""Jobs that keep stored tables up to date with the results of this library's queries.

Each takes ``(spark, data_dir, path)`` and writes below ``path``.  Records are added
once by their identity, and forecasts, histories and recipes replace what they
revise, so running a job again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import alerts, feeds, measures, upkeep, vendor
from canopy.operators.common import DEFAULT_AS_OF, ts_lit
from canopy.plans import ingest, warehouse
from canopy.sources.messages import MESSAGE_KEY
from canopy.sources.store import Store
from canopy.sources.tables import read_table

#: Message offsets that share a partition.
SPAN = 1_000_000


def _add_rows(spark: SparkSession, path: str, rows: DataFrame, key: list[str]) -> None:
    span = F.concat_ws("-", "partition_id", F.floor(F.col("offset_id") / SPAN))
    Store(spark, path, "span").add(rows.withColumn("span", span), key, files=4)


def store_vendor_records(spark: SparkSession, data_dir: str, path: str, as_of=DEFAULT_AS_OF) -> None:
    """Conformed vendor records, and LED and nutrient readings in tables of their own."""
    messages = read_table(spark, data_dir, "sensor_messages")
    _add_rows(spark, f"{path}/records", vendor.conform_wide_record(messages, as_of), ["partition_id", "offset_id"])
    key = ["partition_id", "offset_id", "element_index"]
    readings = vendor.load_led_nutrient(messages, keep=key)
    empty = {"led": ["zone_id", "tank_id", "n_total", "p_total"], "nutrient": ["rack_id", "level_id", "ppfd", "ratio_rb", "spectral_recipe_id"]}
    for kind, others in empty.items():
        _add_rows(spark, f"{path}/{kind}", readings.where(F.col("kind") == kind).drop("kind", *others), key)


def store_harvest_forecast(spark: SparkSession, data_dir: str, path: str, as_of=DEFAULT_AS_OF) -> None:
    """Forecast log: the rows of a forecast replace those made for the same time before."""
    made = F.date_format(ts_lit(as_of), "yyyyMMdd'T'HHmmss")
    Store(spark, path, "made_at").write(warehouse.harvest_forecast(spark, data_dir, as_of).withColumn("made_at", made))


def store_weather(spark: SparkSession, data_dir: str, path: str) -> None:
    """Weather history by month: newly landed hours are merged into the months they touch."""
    history, fetched = Store(spark, path, "month"), feeds.flatten_weather(read_table(spark, data_dir, "feed_payloads"))
    if not history.current()["version"]:
        history.write(read_table(spark, data_dir, "weather_hourly").withColumn("month", upkeep.month_of()))
    months = [r[0] for r in fetched.select(upkeep.month_of("ts")).distinct().collect()]
    merged = feeds.merge_weather(history.read(months), fetched)
    kept = history.read(months).select("location_id", "latitude", "longitude").dropDuplicates(["location_id"])
    columns = history.read([]).columns
    rows = merged.join(kept, "location_id", "left").withColumn("month", upkeep.month_of())
    history.write(rows.select(*[F.col(c) if c in rows.columns else F.lit(None).alias(c) for c in columns]), replace=months)


def store_recipe_targets(spark: SparkSession, data_dir: str, path: str, as_of=DEFAULT_AS_OF) -> None:
    """Current recipe targets with their optimum, as a new version of the whole table."""
    rows = warehouse.upsert_recipe_targets(spark, data_dir, as_of).withColumn("kind", F.lit("targets"))
    Store(spark, path, "kind").write(rows, replace="all")


def store_recipe_health(spark: SparkSession, data_dir: str, path: str) -> None:
    """Recipe health of wide records, and apart from it the records that have no recipe."""
    wide, targets = (read_table(spark, data_dir, name) for name in ("telemetry_wide", "recipe_targets"))
    for name, rows in (("health", measures.recipe_health(wide, targets)),
                       ("without_recipe", measures.records_without_recipe(wide, targets).select("lineage_uuid", "timestamp", "species_variety", "growth_stage"))):
        Store(spark, f"{path}/{name}", "month").write(rows.withColumn("month", upkeep.month_of()), replace="all")


def publish_actions(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Publish safety commands, corrective actions by severity, and enriched records.

    Messages (topic, id, key, value) are added to a table by topic; one that was
    published before is not published again.  Returns the table.
    """
    commands = alerts.build_commands(alerts.safety_commands(read_table(spark, data_dir, "telemetry_wide")))
    actions = alerts.route_by_severity(alerts.anomaly_actions(read_table(spark, data_dir, "sensor_messages")))
    enriched = ingest.enriched_records(spark, data_dir)

    def messages(rows: DataFrame, topic, name, key: str) -> DataFrame:
        return rows.select(topic.alias("topic"), name.alias("id"), F.col(key).alias("key"), F.to_json(F.struct(*rows.columns)).alias("value"))

    outbox = Store(spark, path, "topic")
    for rows in (messages(commands, F.lit("commands"), F.col("command_id"), "target"),
                 messages(actions, F.col("topic"), F.concat_ws("-", "partition_id", "offset_id"), "zone"),
                 messages(enriched, F.lit("telemetry.enriched"), F.concat_ws("-", *MESSAGE_KEY, "element_index"), "sensor_id")):
        outbox.add(rows, ["id"])
    return outbox.read()
