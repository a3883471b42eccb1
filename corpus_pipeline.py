"""Turn raw documents into token ids for training, stage by stage.

Each stage is a function of (spark, docs, folder); its result is written as
Parquet and read again as the next one's input, so a lost executor never costs
more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rebuy.llm.bpe import encode_documents
from rebuy.llm.language import keep_identified
from rebuy.llm.mixing import mixed_documents
from rebuy.llm.secrets import mask_secrets
from rebuy.llm.simhash import keep_one_of_each
from rebuy.llm.tables import read_table
from rebuy.session import ensure_checkpoint_dir

STAGES = [
    ("identify languages", keep_identified),
    ("drop near duplicates", keep_one_of_each),
    ("mask secrets", mask_secrets),
    ("mix sources", mixed_documents),
    ("encode", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; tables go to the shared checkpoint folder."""
    root = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
