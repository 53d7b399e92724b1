"""Jobs over landed files, growth trials and lab records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators import trials
from canopy.sources.jsonfiles import landed_records
from canopy.sources.tables import read_table


def read_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_records(read_table(spark, data_dir, "landed_files"))


def read_positional_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return trials.read_positional_csv(read_table(spark, data_dir, "telemetry_csv_lines"))


def experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return trials.experiment_summary(read_table(spark, data_dir, "trial_records"))


def harmonise_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return trials.harmonise_trials(read_table(spark, data_dir, "trial_records"), read_table(spark, data_dir, "lab_records"))


def load_lab_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return trials.load_lab_tables(read_table(spark, data_dir, "lab_records"))


def sensory_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return trials.sensory_profile(read_table(spark, data_dir, "lab_records"))
