"""The statement job: filings or vendor pages to ordered US-dollar statement rows.

Stages, each a lazy DataFrame over all companies:

1. filings   - report-form facts, concept-mapped, best filing per period end, first filed
               per fiscal header, de-cumulated, with derived Q4 (keyed by filer).
2. strategy  - per company: filings only, filings plus vendor quarterly pages, or vendor pages.
3. vendor    - only the pages the strategy asks for are decoded, resolved to canonical items
               and dated; the profile currency is attached.
4. merge     - one row per (symbol, item, header), filings winning.
5. complete  - half-year relabelling, balance-sheet Q4/FY mirroring, derived FY.
6. metrics   - components per period, prior-year averages and fifteen derived metrics.
7. convert   - US dollars through the monthly FX table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import filings as fo
from ledgerlake.operators import fx as fxo
from ledgerlake.operators import metrics as mo
from ledgerlake.operators import statements as so
from ledgerlake.operators.reshape import COMPANIES_PER_TASK
from ledgerlake.operators.vocabulary import METRIC_NAMES
from ledgerlake.session import cut_lineage
from ledgerlake.sources.filings import validate_facts
from ledgerlake.sources.pages import profile_currency_decode, statement_pages_decode
from ledgerlake.sources.tables import Tables


@dataclass
class StatementInputs:
    companies: DataFrame
    filing_facts: DataFrame
    concept_map: DataFrame
    statement_pages: DataFrame
    item_aliases: DataFrame
    profiles: DataFrame
    fx_series: DataFrame
    fx_observations: DataFrame

    @classmethod
    def from_tables(cls, t: Tables) -> "StatementInputs":
        return cls(
            t.companies,
            t.filing_facts,
            t.concept_map,
            t.statement_pages,
            t.item_aliases,
            t.profiles,
            t.fx_series,
            t.fx_observations,
        )


class StatementPlan:
    """Lazily built stages of the statement job, shared by the queries that need them."""

    def __init__(self, spark: SparkSession, inputs: StatementInputs, metric_names=None):
        self.spark = spark
        self.i = inputs
        self.metric_names = metric_names or METRIC_NAMES
        self.quarantined: DataFrame | None = None
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    # 1. filings
    def resolved(self) -> DataFrame:
        return self._memo("resolved", lambda: fo.concept_resolve(self.i.filing_facts, self.i.concept_map))

    def best(self) -> DataFrame:
        return self._memo("best", lambda: fo.best_filing(self.resolved()))

    def first_filed(self) -> DataFrame:
        # Feeds the filing rows, the filer list and the coverage counts: materialise it once.
        return self._memo("first", lambda: cut_lineage(fo.first_filed_per_period(self.best())))

    def quarters(self) -> DataFrame:
        return self._memo("quarters", lambda: fo.ytd_to_quarters(self.first_filed()))

    def filing_rows(self) -> DataFrame:
        return self._memo("filing_rows", lambda: fo.derive_q4(self.quarters()))

    # 2. strategy
    def taxonomy(self) -> DataFrame:
        return self._memo("taxonomy", lambda: fo.primary_taxonomy(self.i.filing_facts, self.i.concept_map))

    def coverage(self) -> DataFrame:
        return self._memo("coverage", lambda: fo.quarterly_coverage(self.first_filed()))

    def strategy(self) -> DataFrame:
        return self._memo(
            "strategy", lambda: so.source_strategy(self.i.companies, self.first_filed(), self.taxonomy(), self.coverage())
        )

    # 3. vendor
    def decoded_pages(self, all_pages: bool = False) -> DataFrame:
        pages = self.i.statement_pages if all_pages else so.pages_needed(self.i.statement_pages, self.strategy())
        return statement_pages_decode(pages)

    def resolved_pages(self, all_pages: bool = False) -> DataFrame:
        return so.item_resolve(self.decoded_pages(all_pages), self.i.item_aliases, self.i.concept_map)

    def vendor_rows(self) -> DataFrame:
        return self._memo("vendor", lambda: so.period_end_impute(self.resolved_pages()))

    def currencies(self) -> DataFrame:
        return self._memo(
            "currencies", lambda: so.reporting_currency(self.i.companies, profile_currency_decode(self.i.profiles))
        )

    def reconciled(self) -> DataFrame:
        """Both sources side by side, whatever the strategy: every vendor page is decoded."""
        vendor = so.period_end_impute(self.resolved_pages(all_pages=True))
        return so.source_reconcile(self.filing_rows(), self.i.companies, vendor, self.currencies())

    # 4-5. merge and complete
    def merged(self) -> DataFrame:
        return self._memo(
            "merged", lambda: so.source_merge(self.filing_rows(), self.i.companies, self.vendor_rows(), self.currencies())
        )

    def relabelled(self) -> DataFrame:
        # Merged rows pack so well that tasks sized by bytes would hold too many: cut them by companies.
        def build():
            tasks = max(self.spark.sparkContext.defaultParallelism, self.i.companies.count() // COMPANIES_PER_TASK)
            return so.semiannual_relabel(self.merged().repartition(tasks, "symbol"))

        return self._memo("relabelled", build)

    def mirrored(self) -> DataFrame:
        return self._memo("mirrored", lambda: so.balance_sheet_mirror(self.relabelled()))

    def completed(self) -> DataFrame:
        # Every metric, conversion and view starts here: materialise it once.
        return self._memo("completed", lambda: cut_lineage(so.derive_fy(self.mirrored(), self.i.concept_map)))

    # 6. metrics
    def kept_and_dropped(self):
        return self._memo("split", lambda: so.drop_reported_metrics(self.completed(), self.metric_names))

    def components(self) -> DataFrame:
        # The averages join them with themselves: materialise them once.
        return self._memo("components", lambda: cut_lineage(mo.statement_components(self.kept_and_dropped()[0])))

    def averages(self) -> DataFrame:
        return self._memo("averages", lambda: mo.prior_year_average(self.components()))

    def metrics(self) -> DataFrame:
        return self._memo("metrics", lambda: mo.derived_metrics(self.spark, self.components(), self.i.concept_map))

    # 7. convert
    def fx_decoded(self) -> DataFrame:
        return self._memo("fx_decoded", lambda: fxo.fx_observations_decode(self.i.fx_series, self.i.fx_observations))

    def rates(self) -> DataFrame:
        return self._memo("rates", lambda: cut_lineage(fxo.fx_rates_build(self.fx_decoded())))

    def share_units(self) -> DataFrame:
        return self._memo("share_units", lambda: so.statement_share_units(self.kept_and_dropped()[0]))

    def statement_rows(self) -> DataFrame:
        """Reported rows (less recomputed metrics) and derived metric rows, before conversion."""

        def build():
            kept = self.share_units().withColumn("sort_order_metric", F.lit(0))
            derived = self.metrics().withColumn("source", F.lit("derived"))
            return kept.unionByName(derived, allowMissingColumns=True)

        return self._memo("rows", build)

    def converted(self) -> DataFrame:
        return self._memo("converted", lambda: fxo.fx_convert(self.statement_rows(), self.rates()))


STATEMENT_TABLES = [
    "companies",
    "filing_facts",
    "concept_map",
    "statement_pages",
    "item_aliases",
    "profiles",
    "fx_series",
    "fx_observations",
]
_PLANS: dict[tuple, "StatementPlan"] = {}


def input_fingerprint(spark: SparkSession, tables_dir: str, names=STATEMENT_TABLES) -> tuple:
    """(path, bytes, modification time) of every file of the input tables (file-system metadata only)."""
    from ledgerlake.sources.tables import table_path

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            f = files.next()
            out.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(out))


def plan_for(spark: SparkSession, tables_dir: str) -> "StatementPlan":
    """The statement plan of a landing folder, shared by the jobs of one session.

    Its materialised stages are reused while the input files are unchanged; any change in the
    files' sizes or modification times builds a new plan.
    """
    key = (id(spark.sparkContext), tables_dir.rstrip("/"), input_fingerprint(spark, tables_dir))
    if key not in _PLANS:
        _PLANS[key] = StatementPlan(spark, StatementInputs.from_tables(Tables(spark, tables_dir)))
    return _PLANS[key]


def validated_plan(t: Tables) -> "StatementPlan":
    """A plan of its own over accepted filing facts, with the others as ``quarantined``.

    It isn't shared, so the job that stores its rows can delete its stages.
    """
    inputs, quarantined = validated_inputs(StatementInputs.from_tables(t))
    plan = StatementPlan(t.spark, inputs)
    plan.quarantined = quarantined
    return plan


def validated_inputs(inputs: StatementInputs) -> tuple[StatementInputs, DataFrame]:
    """Inputs whose filing facts are only the accepted rows, and the quarantined rows.

    Facts are checked once and stored with the outcome, as several steps read them.
    """
    columns = inputs.filing_facts.columns
    checked = cut_lineage(validate_facts(inputs.filing_facts, inputs.concept_map).select(*columns, "reason"), "checked-facts")
    accepted = checked.filter(F.col("reason").isNull()).select(*columns)
    quarantined = checked.filter(F.col("reason").isNotNull())
    return StatementInputs(**{**inputs.__dict__, "filing_facts": accepted}), quarantined
