"""Build training sequences from raw documents: filter, deduplicate, mask, mix and pack."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.llm import stages

STAGES = [
    ("quality", stages.drop_low_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("secrets", stages.mask_secrets),
    ("mixing", stages.mix_to_weights),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in a data directory and return the packed chunks."""
    return stages.run_stages(spark, sf_dir, STAGES)
