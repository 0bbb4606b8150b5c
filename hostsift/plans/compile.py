"""The compile: latest bodies -> domains -> dedup -> allowlist -> tiers, reports and summary.

``Compilation`` names every intermediate relation of one compile, built lazily from the stored
tables.  Queries that need a single result take just that attribute and Catalyst plans one job;
the compile job persists the shared relations so each is computed once for all outputs.

Physical shape of the main path: the line table is scanned with only the needed columns and
joined to the (broadcast, size-checked) list of bodies to compile; cleaning and extraction are
narrow; one shuffle on ``domain`` deduplicates, with map-side partial aggregation so repeated
and hot domains are collapsed before the exchange; allowlist matching is a broadcast hash join on
label suffixes folded back without another shuffle.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostsift.operators import allowlist as allow
from hostsift.operators import extract, membership, snapshots
from hostsift.sources.allowlist import parse_allowlist
from hostsift.sources.catalog import catalog_from_sources
from hostsift.sources.tables import Tables


class Compilation:
    """All relations of one compile over a catalog, fetch records, stored lines and rules."""

    def __init__(
        self,
        catalog: DataFrame,
        feed_fetches: DataFrame,
        feed_lines: DataFrame,
        rules: DataFrame | None = None,
        as_of=None,
        bodies: DataFrame | None = None,
    ):
        self.catalog = catalog
        self.feed_fetches = feed_fetches
        self.feed_lines = feed_lines
        self.rules = rules
        self.as_of = as_of
        self._bodies = bodies

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str, as_of=None, with_allowlist: bool = True) -> "Compilation":
        t = Tables(spark, folder)
        rules = parse_allowlist(t.allowlist_lines) if with_allowlist else None
        return cls(catalog_from_sources(t.feed_sources), t.feed_fetches, t.feed_lines, rules, as_of)

    @cached_property
    def bodies(self) -> DataFrame:
        """(source_id, source_name, is_general, fetch_id, fetched_at) of each body compiled."""
        if self._bodies is not None:
            return self._bodies
        return snapshots.catalog_bodies(self.catalog, self.feed_fetches, self.as_of)

    @cached_property
    def body_lines(self) -> DataFrame:
        lines = self.feed_lines.select("fetch_id", "source_name", "line_no", "line")
        return snapshots.lines_of(lines, self.bodies, ("fetch_id", "source_id", "is_general"))

    @cached_property
    def classified(self) -> DataFrame:
        return extract.classify_lines(self.body_lines)

    @cached_property
    def extracted(self) -> DataFrame:
        """One row per extracting line: source_name, source_id, is_general, fetch_id, line_no, domain, format."""
        return extract.extract_domains(self.body_lines)

    @cached_property
    def observed(self) -> DataFrame:
        """(domain, source_id, is_general) per extracting line: what membership and totals read."""
        return self.extracted.select("domain", "source_id", "is_general")

    @cached_property
    def observations(self) -> DataFrame:
        """(domain, source_id, is_general, n): the annotated bag of observations."""
        return membership.annotate(self.extracted)

    @cached_property
    def membership(self) -> DataFrame:
        return membership.domain_membership(self.observed)

    @cached_property
    def flagged(self) -> DataFrame:
        """Membership plus allowlisted / exact_hit / wildcard_hits."""
        if self.rules is None:
            return self.membership.select(
                "*", F.lit(False).alias("allowlisted"), F.lit(False).alias("exact_hit"), F.lit(0).cast("bigint").alias("wildcard_hits")
            )
        return allow.flag_allowlisted(self.membership, self.rules)

    @cached_property
    def survivors(self) -> DataFrame:
        return membership.survivors(self.flagged)

    @cached_property
    def tiers(self) -> DataFrame:
        return membership.tiers(self.survivors)

    @cached_property
    def summary(self) -> DataFrame:
        return membership.compile_summary(self.flagged)

    @cached_property
    def totals(self) -> DataFrame:
        return membership.source_totals(self.observed.select("source_id"), self.catalog)

    @cached_property
    def contributions(self) -> DataFrame:
        return membership.unique_contribution(self.survivors, self.catalog)

    @cached_property
    def report(self) -> DataFrame:
        return membership.source_report(self.catalog, self.totals, self.contributions)

    def persist_shared(self) -> "Compilation":
        """Persist what several outputs read, so the bodies are parsed once per compile.

        The narrow extracted rows feed both membership and per-feed totals; the flagged
        membership and the totals feed the tiers, report, summary and header.
        """
        self.observed.persist()
        self.__dict__["flagged"] = self.flagged.persist()
        self.__dict__["totals"] = self.totals.persist()
        return self

    def release_shared(self) -> None:
        """Drop what :meth:`persist_shared` kept, once every output is written."""
        for name in ("totals", "flagged", "observed"):
            self.__dict__[name].unpersist()
