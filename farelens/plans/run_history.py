"""Queries over the results of earlier comparison runs."""

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import runs
from farelens.runtime import new_scratch_path
from farelens.sources.results import read_results, write_results
from farelens.sources.tables import read_table


def results_csv_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all run results to CSV and read them back."""
    results = read_table(spark, sf_dir, "run_results").drop("model_order")
    results_dir = new_scratch_path(spark, "export")
    write_results(results, results_dir, "results")
    return read_results(spark, results_dir, "results", results.schema)


def best_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each run's best models by AUC, accuracy and training time."""
    return runs.best_models(read_table(spark, sf_dir, "run_results"))


def metric_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot results to one row per run, model and metric for the three comparison charts."""
    return runs.metric_comparison(read_table(spark, sf_dir, "run_results"))


def run_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each model's metric variability across runs and how often it ranks first."""
    return runs.run_stability(read_table(spark, sf_dir, "run_results"))


def speed_quality_tradeoff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's slowdown and AUC gap per run, and flag Pareto-dominated models."""
    return runs.speed_quality_tradeoff(read_table(spark, sf_dir, "run_results"))
