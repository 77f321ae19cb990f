"""Mix overlapping sources to target weights using min-cost flow.

Documents that belong to the same set of sources share a membership pattern. Tokens flow from each pattern to the quotas
of its sources. The cost increases with each pass over a pattern, so unused text is sampled before any is repeated.
Only per-pattern totals are collected to the driver; documents are then sampled in a seeded order.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from filingscope.llm.steps import (
    wrap_with_identity,
    join_and_number_duplicates,
    stored,
    with_running_total,
)
from filingscope.llm.text import WORD_PATTERN, count_matches
from filingscope.operators.skew import salted_join

Source = str | None
Pattern = tuple[Source, ...]

MAX_PATTERNS = 1_000_000
_COST_STEPS_PER_PASS = 8


def compute_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, float], budget: float
) -> dict[Source, float]:
    """Allocate the budget by weight, redistributing any excess over a source's cap to the remaining sources."""
    targets = dict.fromkeys(caps, 0.0)
    weighted_sources = [source for source in caps if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: caps[source] / weights[source]
    ):
        targets[source] = float(
            min(caps[source], budget * weights[source] / remaining_weight)
        )
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def _decrement_tokens(
    token_counts: dict[Source, int], source: Source, amount: int
) -> None:
    token_counts[source] -= amount
    if not token_counts[source]:
        del token_counts[source]


class _ResidualNetwork:
    """The bipartite residual network between patterns, identified by index, and their sources.

    Forward edges run from a pattern to each of its sources. Reverse edges can cancel the flow recorded in ``served``.
    """

    def __init__(self, patterns: Sequence[Pattern], quotas: Mapping[Source, int]):
        self._unmet = {source: quota for source, quota in quotas.items() if quota}
        self.served: list[dict[Source, int]] = [{} for _ in patterns]
        self._members: dict[Source, list[int]] = defaultdict(list)
        for index, pattern in enumerate(patterns):
            for source in pattern:
                self._members[source].append(index)

    def _shortest_ways(self) -> dict:
        """Build the level graph, mapping each node that can reach an unmet quota to its shortest-path successors."""
        level_graph = {}
        level = {source: [] for source in self._unmet}
        while level:
            level_graph |= level
            frontier, level = level, defaultdict(list)
            for node in frontier:
                for predecessor in (
                    self.served[node] if isinstance(node, int) else self._members[node]
                ):
                    if predecessor not in level_graph:
                        level[predecessor].append(node)
        return level_graph

    def _augment(self, path: list, tokens: int) -> int:
        """Push the bottleneck flow along an alternating pattern-source path and return the remaining tokens."""
        reverse_edges = list(zip(path[1::2], path[2::2]))
        flow = min(
            tokens,
            self._unmet[path[-1]],
            *(self.served[pattern][source] for source, pattern in reverse_edges),
        )
        for pattern, source in zip(path[::2], path[1::2]):
            self.served[pattern][source] = self.served[pattern].get(source, 0) + flow
        for source, pattern in reverse_edges:
            _decrement_tokens(self.served[pattern], source, flow)
        _decrement_tokens(self._unmet, path[-1], flow)
        return tokens - flow

    def _send(self, start: int, tokens: int, level_graph: dict) -> int:
        """Push tokens through ``level_graph``, pruning saturated and dead-end edges, and return the remainder."""
        path = [start]
        while tokens and path:
            node, successors = path[-1], level_graph[path[-1]]
            if node in self._unmet:
                tokens = self._augment(path, tokens)
                path = [start]
            elif not successors:
                path.pop()
                if path:
                    level_graph[path[-1]].pop()
            elif (
                isinstance(successors[-1], int)
                and node not in self.served[successors[-1]]
            ):
                successors.pop()
            else:
                path.append(successors[-1])
        return tokens

    def fill(self, supplies: dict[int, int]) -> None:
        """Route as much of the patterns' token supply as possible using blocking flows (Dinitz, 1970)."""
        while supplies and self._unmet:
            level_graph = self._shortest_ways()
            remaining = (
                (start, self._send(start, tokens, level_graph))
                for start, tokens in supplies.items()
                if start in level_graph
            )
            supplies = {start: tokens for start, tokens in remaining if tokens}


def route_tokens(
    supplies: Mapping[Pattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the tokens allocated from each pattern to each source in a min-cost max-flow solution.

    The convex repetition cost is split into edges of increasing cost, each covering one eighth of a pass. All other
    edges have zero cost, so solving a max flow at each cost level in turn is the successive shortest path algorithm.
    """
    network = _ResidualNetwork(list(supplies), quotas)
    steps = _COST_STEPS_PER_PASS
    for step in range(max_passes * steps):
        network.fill(
            dict(
                enumerate(
                    size * (step + 1) // steps - size * step // steps
                    for size in supplies.values()
                )
            )
        )
    return {
        pattern: dict.fromkeys(pattern, 0) | allocation
        for pattern, allocation in zip(supplies, network.served)
    }


@dataclass(frozen=True)
class MixPlan:
    """Target and allocated token counts for each source. Overlap can leave a source below its target."""

    targets: dict[Source, float]
    routes: dict[Pattern, dict[Source, int]]
    max_passes: int


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


class SourceMixer:
    """Computes corpus statistics once so that any number of mixes can be planned and sampled.

    ``sources`` is an array of a document's sources and defaults to its ``source`` alone. Null is a valid source, but
    documents with a null or empty array are never sampled. Neither are those whose ``size`` (word count by default) is
    null or 0. Documents are never truncated. Duplicate rows and rows with a null ID count as separate documents; ties
    are adjacent in the sampling order. Empty input produces an empty mix.

    The flow is solved on the driver, with time and memory roughly linear in the total length of the patterns. Raises
    ``ValueError`` if the corpus has more than ``max_patterns`` patterns.
    """

    def __init__(
        self,
        docs: DataFrame,
        sources: Column | None = None,
        size: Column | None = None,
        max_patterns: int = MAX_PATTERNS,
    ):
        sources = array("source") if sources is None else coalesce(sources, array())
        size = (
            count_matches("text", WORD_PATTERN)
            if size is None
            else greatest(size.cast("bigint"), lit(0))
        )
        pattern = sort_array(array_distinct(sources.cast("array<string>")))
        self._docs = docs
        self._identity = struct(
            "doc_id", xxhash64("text").alias("text"), pattern.alias("pattern")
        )
        by_identity = docs.select(
            self._identity.alias("identity"), size.alias("size")
        ).groupBy("identity")
        self._members = stored(
            by_identity.agg(F.max("size").alias("size"), count("*").alias("copies"))
        )
        pattern_totals = self._members.groupBy("identity.pattern").agg(
            F.sum(col("size") * col("copies"))
        )
        pattern_rows = (
            pattern_totals.orderBy("pattern").limit(max_patterns + 1).collect()
        )
        if len(pattern_rows) > max_patterns:
            raise ValueError(
                f"the sources overlap in more than {max_patterns} patterns"
            )
        self.supplies: dict[Pattern, int] = {
            tuple(pattern): tokens for pattern, tokens in pattern_rows
        }

    @property
    def source_sizes(self) -> dict[Source, int]:
        """Token counts per source, in code point order with null last. Shared documents count towards each source."""
        sizes = Counter()
        for pattern, tokens in self.supplies.items():
            sizes.update(dict.fromkeys(pattern, tokens))
        return {source: sizes[source] for source in sorted(sizes, key=_source_sort_key)}

    def plan(
        self,
        weights: Mapping[Source, float],
        budget_share: float = 1.0,
        max_passes: int = 2,
    ) -> MixPlan:
        """Plan a mix of ``budget_share`` times the corpus size, using each document at most ``max_passes`` times."""
        if max_passes < 1 or not 0 <= budget_share < math.inf:
            raise ValueError(
                "a mix needs at least one pass and a budget that is not negative"
            )
        caps = {source: max_passes * size for source, size in self.source_sizes.items()}
        targets = compute_capped_targets(
            weights, caps, budget_share * sum(self.supplies.values())
        )
        quotas = {source: round(target) for source, target in targets.items()}
        return MixPlan(
            targets, route_tokens(self.supplies, quotas, max_passes), max_passes
        )

    def _stretches(self, plan: MixPlan) -> DataFrame:
        """Return each pattern's tokens per pass and the end offset of the token range assigned to each source."""
        rows = [
            (
                list(pattern),
                self.supplies[pattern],
                list(accumulate(allocation.values())),
            )
            for pattern, allocation in plan.routes.items()
        ]
        schema = "pattern array<string>, one_pass bigint, ends array<bigint>"
        return stored(self._docs.sparkSession.createDataFrame(rows, schema))

    def _drawn(self, plan: MixPlan, seed: int, *replaced_columns: str) -> DataFrame:
        with_sort_key = self._members.withColumns(
            {"pattern": col("identity.pattern"), "lot": xxhash64(lit(seed), "identity")}
        )
        with_offsets = stored(
            with_running_total(
                with_sort_key,
                "pattern",
                ["lot", "identity"],
                col("size") * col("copies"),
            )
        )
        with_ranges = salted_join(with_offsets, self._stretches(plan), ["pattern"])
        joined = join_and_number_duplicates(
            wrap_with_identity(self._docs, self._identity, *replaced_columns),
            with_ranges,
            self._members,
        )

        def find_range_index(pass_index: Column) -> Column:
            start = (
                pass_index * col("one_pass") + col("before") + col("copy") * col("size")
            )
            return F.size(
                F.filter("ends", lambda end: 2 * end <= 2 * start + col("size"))
            )

        range_indices = transform(
            sequence(lit(0), lit(plan.max_passes - 1)), find_range_index
        )
        valid_indices = F.filter(
            range_indices, lambda index: (index < F.size("ends")) & (col("size") > 0)
        )
        return joined.withColumn(
            "drawn_for", transform(valid_indices, lambda index: col("pattern")[index])
        )

    def draw(self, plan: MixPlan, seed: int = 0) -> DataFrame:
        """Return every row with its ``size`` and ``drawn_for``, the source assigned to each occurrence in the mix.

        Within a pattern, documents are ordered by a seeded hash and repeated for each pass, and each source is assigned
        a contiguous token range. A whole document goes to the range containing its midpoint, so each range boundary is
        off by at most half a document. Existing ``size`` and ``drawn_for`` columns are replaced.
        """
        return self._drawn(plan, seed, "size", "drawn_for").select(
            "row.*", "size", "drawn_for"
        )

    def mix(self, plan: MixPlan, seed: int = 0) -> DataFrame:
        """Return the mixed dataset, with one unchanged copy of a row for each time ``draw`` samples it."""
        return (
            self._drawn(plan, seed).select("row", explode("drawn_for")).select("row.*")
        )
