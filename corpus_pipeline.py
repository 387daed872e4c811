"""A cleaning run over a corpus: from raw documents to token ids.

Each stage takes the documents its predecessor kept, as a DataFrame read from Parquet, and the folder with the
other tables. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenaflow.llm import decontamination, near_duplicates, personal_data, quality_classifier, sentencepieces
from arenaflow.session import new_run_folder

STAGES = [
    ("quality classifier", quality_classifier.keep_good),
    ("near-duplicates", near_duplicates.keep_one_of_each),
    ("benchmark decontamination", decontamination.keep_clean),
    ("personal data", personal_data.redact),
    ("pieces", sentencepieces.encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each stage's result is written to shared storage."""
    root = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}.parquet"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
