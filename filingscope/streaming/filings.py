"""Streaming job that indexes filings as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from filingscope.functions.vectors import format_counts
from filingscope.inputs import Inputs
from filingscope.models.embedders import Embedder, HashingEmbedder
from filingscope.operators.chunking import explode_chunks, with_chunks, with_vectors
from filingscope.settings import TARGET_SECTIONS, Chunking
from filingscope.sources.files import output_folder, report_folder
from filingscope.sources.schemas import INDEXED_FILINGS_SCHEMA
from filingscope.streaming.replay import replay_tables
from filingscope.streaming.sinks import append_to


class StreamingChunkIndex:
    """Chunks and embeds each incoming filing and appends it to a persistent index. Stateless, with no shuffle."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        chunking: Chunking = Chunking(),
        embedder: Embedder = HashingEmbedder(),
    ):
        self.spark = spark
        self.folder = folder
        self.chunking = chunking
        self.embedder = embedder

    def writer(self, filings: DataFrame) -> DataStreamWriter:
        return append_to(
            with_vectors(with_chunks(filings, self.chunking), self.embedder),
            self.folder,
            "index",
        )

    def read(self) -> DataFrame:
        """Return one row per filing with ``chunks`` and ``vectors``, ready for ``rank_indexed_filings``."""
        return self.spark.read.schema(INDEXED_FILINGS_SCHEMA).parquet(
            f"{self.folder}/index"
        )


def stream_chunk_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay all filings through a ``StreamingChunkIndex`` and return its chunks and token counts."""
    index = StreamingChunkIndex(
        spark, report_folder(output_folder(spark, out_dir), "live_chunk_index")
    )
    replay_tables(
        index.writer,
        Inputs(spark, data_dir).corpus.select(
            "filing_id", *map(str.lower, TARGET_SECTIONS)
        ),
    )
    chunks = explode_chunks(index.read(), "chunk_id", "words")
    return chunks.select(
        "filing_id", "chunk_id", "words", format_counts(col("vector")).alias("counts")
    )
