"""A text corpus made ready for training, in five stages.

Each stage takes (spark, documents, sf_dir), works on all that the stage before kept, and returns
documents; the last one returns where each piece of each document lies in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditpit.llm.decontamination import keep_clean
from creditpit.llm.packing import pack_documents
from creditpit.llm.personal_data import mask_personal_data
from creditpit.llm.quality_ratio import keep_good
from creditpit.llm.simhash import keep_one_per_group
from creditpit.llm.storage import Scratch
from creditpit.sources import read_source

STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_per_group),
    ("benchmark decontamination", keep_clean),
    ("personal data", mask_personal_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies every stage to the documents table; each result is stored before the next stage reads it."""
    scratch = Scratch(spark, "corpus")
    current = read_source(spark, sf_dir, "documents")
    for _, stage in STAGES:
        current = scratch.store(stage(spark, current, sf_dir))
    return current
