"""Queries that build labelled review datasets from label distribution plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.jobs.datasets import assemble_dataset, generate_texts
from plaudit.models import offline
from plaudit.models.inference import Model
from plaudit.operators import datasets
from plaudit.settings import GenerationConfig
from plaudit.sources.archive import compute_load_label, load
from plaudit.sources.store import Store


def label_quotas(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Convert each plan's label percentages to review counts, with a small seeded jitter."""
    return datasets.compute_label_quotas(load(spark, folder, "dataset_plans"), seed)


def quota_id_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each product and label in a plan a contiguous id range for text generation."""
    return datasets.assign_id_ranges(
        datasets.compute_label_quotas(load(spark, folder, "dataset_plans"))
    )


def labelled_dataset_job(
    spark: SparkSession, folder: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Build a shuffled, renumbered dataset of labelled texts from plans and recorded replies."""
    plans = load(spark, folder, "dataset_plans")
    replies = load(spark, folder, "dataset_replies")
    catalogue = load(spark, folder, "products")
    return assemble_dataset(Store(spark, output), plans, replies, catalogue, seed)


def generate_labelled_text(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model: Model = offline.WRITING_MODEL,
    brief: GenerationConfig = GenerationConfig(),
) -> DataFrame:
    """Generate a review for each id in each plan, using a template-based model by default."""
    plans = load(spark, folder, "dataset_plans")
    catalogue = load(spark, folder, "products")
    load_label = compute_load_label(
        spark, folder, ["dataset_plans", "products"], model.identity, brief
    )
    return generate_texts(
        Store(spark, output), plans, catalogue, model, load_label, brief=brief
    )


def label_mix_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the generated texts against the requested products, labels and id ranges."""
    replies = datasets.first_parseable_replies(load(spark, folder, "dataset_replies"))
    texts = datasets.parse_generated_texts(replies)
    return datasets.audit_generated_texts(quota_id_ranges(spark, folder), texts)
