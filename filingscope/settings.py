"""Extraction, chunking and rate limit settings shared by all jobs."""

import hashlib
import math
from dataclasses import dataclass

# Business overview, management's discussion, market risk and financial statements, in chunk order.
TARGET_SECTIONS = ("section_1", "section_7", "section_7A", "section_8")
DEFAULT_SPLITS = ("train",)
DEFAULT_TOP_K = 3
DEEP_TOP_K = 15
DEFAULT_FILING_TYPE = "10-K"
DEFAULT_QUERY = "What is the %s?"
RECORDED_DIMENSIONS = 64


@dataclass(frozen=True)
class Chunking:
    """Settings for splitting sections into chunks of ``size`` words that overlap by ``overlap`` words.

    Only sections of at least ``min_chars`` characters are chunked.
    """

    size: int = 500
    overlap: int = 50
    sections: tuple[str, ...] = TARGET_SECTIONS
    min_chars: int = 200

    def __post_init__(self):
        if not 0 <= self.overlap < self.size:
            raise ValueError(
                f"need 0 <= overlap < size, got overlap {self.overlap} and size {self.size}"
            )


@dataclass(frozen=True)
class Pacing:
    """Concurrency, commit batching and rate limit settings for a paid model.

    At most ``max_tasks`` tasks call the model concurrently. Output is committed in batches, so a failure loses only the
    current batch: about ``filings_per_commit`` filings, or ``1 / max_commits`` of the total. The rate limit across all
    tasks is ``calls_per_second``, with up to ``burst`` extra calls after an idle period.
    """

    max_tasks: int = 16
    filings_per_commit: int = 500
    max_commits: int = 64
    calls_per_second: float | None = None
    burst: int = 0

    def __post_init__(self):
        if (
            self.max_tasks < 1
            or self.burst < 0
            or not (self.calls_per_second is None or self.calls_per_second > 0)
        ):
            raise ValueError(
                "a paced model needs a task, a rate above zero and a burst that is not negative"
            )

    def commits(self, num_filings: int) -> int:
        return max(
            1, min(self.max_commits, math.ceil(num_filings / self.filings_per_commit))
        )


@dataclass(frozen=True)
class Variable:
    """A value to extract, with its retrieval settings and the regex used by the offline extractor."""

    name: str
    query: str | None = None
    sections: tuple[str, ...] = ()
    keywords: tuple[str, ...] = ()
    pattern: str | None = None
    recorded_vector: tuple[float, ...] | None = None

    @property
    def search_text(self) -> str:
        return DEFAULT_QUERY % self.name if self.query is None else self.query


REVENUE = "Total Revenues"
NET_INCOME = "Net Income"
SEGMENT = "Business Segment"
_NUMBER_PATTERN = r"[0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?"

# The variables extracted when no catalog is given, with their section scopes and keywords.
STANDARD_VARIABLES = (
    Variable(
        REVENUE,
        query="Total revenues for each fiscal year, for the group and for its parent company",
        sections=("section_7", "section_8"),
        keywords=("total revenues", "total revenue"),
        pattern=rf"(?i)total revenues? (?:were |was |of |reached )?\$ ?({_NUMBER_PATTERN})",
    ),
    Variable(
        NET_INCOME,
        query="Net income or net loss for each fiscal year, for the group and for its parent company",
        sections=("section_7", "section_8"),
        keywords=("net income", "net loss"),
        pattern=rf"(?i)net (?:income|loss) (?:was |of )?(-?\$ ?\(?{_NUMBER_PATTERN}\)?)",
    ),
    Variable(
        SEGMENT,
        query="Names of the segments and divisions in which the company reports its operations",
        sections=("section_1", "section_7"),
        pattern=r"(?:[Tt]he|[Oo]ur) ([A-Z][a-z]+(?: [A-Z][a-z]+){0,3}) (?:segment|division)",
    ),
)


def validate_top_k(top_k: int) -> int:
    if top_k < 1:
        raise ValueError(f"top_k must be at least 1, got {top_k}")
    return top_k


def fingerprint(*settings) -> str:
    """Return a short hash of the settings, so that cached output is reused only when they match."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:16]
