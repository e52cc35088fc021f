"""Startup funding jobs over companies, funding round versions and acquisitions.

Funding rounds arrive as versions: a round corrected later is delivered again
with a newer ``updated_at``. Every analysis uses the current version of each
round; amounts count as disclosed only in US dollars and when positive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import dense_periods
from marketlens.functions.parse import parse_date
from marketlens.functions.text import category_key, round_type_key
from marketlens.operators.assemble import build_dataset
from marketlens.operators.clean import deduplicate, parse_types
from marketlens.operators.core import join_null_safe, ratio
from marketlens.operators.explore import check_keys, check_references, value_counts
from marketlens.operators.funding import (
    company_funding,
    cumulative_cashflow,
    funding_patterns,
    funding_summary,
    investment_returns,
    stage_transitions,
)
from marketlens.operators.graph import ultimate_parents
from marketlens.operators.history import known_versions
from marketlens.operators.market import dense_series, promising_segments, segment_tiers, trend
from marketlens.operators.ordered import quantiles
from marketlens.operators.survival import cohort_survival
from marketlens.session import new_work_dir
from marketlens.sources.database import read_database
from marketlens.sources.sinks import write_dataset
from marketlens.sources.tables import load

FIRST_YEAR, LAST_YEAR = 1996, 2013
# Typed company fields: the raw text column and what it holds.
COMPANY_FIELDS = {"founded_on": ("founded_at", "date"), "funding_total_usd": ("funding_total", "money")}


def round_version_order() -> list[Column]:
    """The order of a round's versions: the last one counts.

    The newest ``updated_at`` wins. Of versions that share it, the greater one does,
    comparing the cleaned columns in the order of the current round table, null
    lowest, so the choice never depends on row order.
    """
    return [
        F.col("updated_at"), F.col("company_id"), F.col("funded_at"), round_type_key("funding_round_type"), F.col("raised_amount"),
        F.upper("currency_code"), F.col("participants"), F.col("pre_money_valuation"),
    ]


def disclosed_usd(currency: str = "currency_code", amount: str = "raised_amount"):
    """The raised amount when it is in US dollars (any case) and positive, else null."""
    return F.when((F.upper(F.col(currency)) == "USD") & (F.col(amount) > 0), F.col(amount))


def current_rounds(spark: SparkSession, base: str) -> DataFrame:
    """The latest version of every funding round, with its disclosed US-dollar amount.

    The newest version is picked by an aggregate per round id, which combines
    versions map-side instead of sorting each round's versions.
    """
    rounds = load(spark, base, "funding_rounds")
    current = deduplicate(rounds, ["funding_round_id"], round_version_order())
    return current.withColumn("disclosed_usd", disclosed_usd())


def funding_totals_as_known(spark: SparkSession, base: str) -> DataFrame:
    """Funding per year as it was known at each new year, to see how much late reports and corrections still change.

    ``known_share`` compares a total with what is known of that year at the last new year.
    """
    rounds = load(spark, base, "funding_rounds")
    first, last = (F.make_date(F.year(day) + 1, F.lit(1), F.lit(1)) for day in (F.min("funded_at"), F.max("updated_at")))
    dates = F.broadcast(rounds.agg(first.alias("_first"), last.alias("_last")))
    versions = known_versions(rounds, "funding_round_id", "updated_at", round_version_order()).where(F.col("funded_at").isNotNull())
    spans = versions.groupBy("known_from", "known_until", F.year("funded_at").alias("funded_year")).agg(
        F.count("*").alias("rounds"), F.coalesce(F.sum(disclosed_usd()), F.lit(0)).cast("double").alias("usd")
    )
    # A span lasts to the last new year before its versions were replaced.
    spans = spans.crossJoin(dates).withColumns({
        "_from": F.greatest("known_from", "_first"), "_to": F.coalesce(F.add_months("known_until", -12), F.col("_last")),
    }).where(F.col("_from") <= F.col("_to"))
    known = dense_periods(spans.select("funded_year", "rounds", "usd", "_last", "_from", "_to"), "_from", "_to", "year", "report_date")
    totals = known.groupBy("report_date", "funded_year", "_last").agg(F.sum("rounds").alias("rounds"), F.sum("usd").alias("raised_usd"))
    final = F.sum(F.when(F.col("report_date") == F.col("_last"), F.col("raised_usd"))).over(Window.partitionBy("funded_year"))
    return totals.select("report_date", "funded_year", "rounds", "raised_usd", ratio("raised_usd", final).alias("known_share"))


def companies_with_category(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "companies").withColumn("category", category_key("category_code"))


def _rounds_with_category(spark: SparkSession, base: str) -> DataFrame:
    """Current rounds of known companies with the company's category."""
    cats = companies_with_category(spark, base).select("company_id", "category")
    return current_rounds(spark, base).join(cats, "company_id", "inner")


def category_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Count and share of each raw category code, null and blanks included."""
    vc = value_counts(load(spark, base, "companies"), "category_code", count_name="companies")
    return vc.select("category_code", "companies", "share")


def category_code_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Raw and normalised category code of every company."""
    return load(spark, base, "companies").select(
        "company_id", F.col("category_code").alias("raw_category"), category_key("category_code").alias("category")
    )


def company_fields_parse(spark: SparkSession, base: str) -> DataFrame:
    """Founding dates and funding totals parsed from raw text, with failure flags."""
    return parse_types(load(spark, base, "companies"), COMPANY_FIELDS).select(
        "company_id", "founded_on", F.col("founded_on_failed").alias("founded_failed"),
        "funding_total_usd", F.col("funding_total_usd_failed").alias("total_failed"),
    )


def round_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Key health of ``funding_round_id`` in the delivered round versions."""
    return check_keys(load(spark, base, "funding_rounds"), ["funding_round_id"])


def round_reference_check(spark: SparkSession, base: str) -> DataFrame:
    """References from rounds and acquisitions to companies: matched, orphaned, null and childless."""
    companies = load(spark, base, "companies")
    rounds = load(spark, base, "funding_rounds")
    acq = load(spark, base, "acquisitions")
    parts = [
        check_references(rounds, companies, "company_id", "company_id", "funding_rounds.company_id"),
        check_references(acq, companies, "acquiring_company_id", "company_id", "acquisitions.acquiring_company_id"),
        check_references(acq, companies, "acquired_company_id", "company_id", "acquisitions.acquired_company_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def funding_by_year_type(spark: SparkSession, base: str) -> DataFrame:
    """Deals, funded companies and disclosed round sizes per year and normalised round type."""
    rounds = current_rounds(spark, base).where(F.col("funded_at").isNotNull())
    rounds = rounds.withColumn("year", F.year("funded_at")).withColumn("funding_round_type", round_type_key("funding_round_type"))
    s = funding_summary(rounds, "company_id", "disclosed_usd", ["year", "funding_round_type"])
    return s.select(
        F.col("year").cast("int"), "funding_round_type", "rounds", "companies", "disclosed",
        F.col("raised").cast("double").alias("raised_usd"), F.col("median").alias("median_usd"),
    )


def company_funding_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per company with a current round: rounds, disclosed total and largest round, first and last date."""
    p = company_funding(current_rounds(spark, base), "company_id", "funded_at", "disclosed_usd")
    return p.select(
        "company_id", "rounds", F.col("total").alias("disclosed_usd"), F.col("largest").alias("largest_usd"),
        F.col("first_date").alias("first_funded"), F.col("last_date").alias("last_funded"), F.col("span_days").cast("int"),
    )


def round_number_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Reach, repeat funding, gaps and step-ups by round number."""
    p = funding_patterns(current_rounds(spark, base), "company_id", "funded_at", "funding_round_id", "disclosed_usd")
    return p.select(
        F.col("round_number").cast("int"), "companies", "raised_again_share", "median_gap_days", "median_step_up"
    )


def round_type_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Probability of each move from one round type to a company's next round type."""
    rounds = current_rounds(spark, base).withColumn("round_type", round_type_key("funding_round_type"))
    t = stage_transitions(rounds, "company_id", "funded_at", "round_type", "funding_round_id")
    return t.select("from_type", "to_type", "moves", "probability")


def category_abc_tiers(spark: SparkSession, base: str) -> DataFrame:
    """ABC tiers of categories by total disclosed funding."""
    rounds = _rounds_with_category(spark, base).where(F.col("disclosed_usd").isNotNull())
    t = segment_tiers(rounds, "category", "disclosed_usd")
    return t.select(
        "category", F.col("total").alias("raised_usd"), "share", "cum_share_before", "tier", F.col("rank").cast("int")
    )


def _yearly_category_totals(spark: SparkSession, base: str, first: int, last: int) -> DataFrame:
    """Disclosed funding per category and year from ``first`` to ``last``, for every category with a dated round."""
    series = dense_series(
        _rounds_with_category(spark, base), "funded_at", "year", ["category"], [F.sum("disclosed_usd").alias("total")],
        start=F.make_date(F.lit(first), F.lit(1), F.lit(1)), end=F.make_date(F.lit(last), F.lit(1), F.lit(1)),
        zero={"total": 0.0},
    )
    return series.withColumn("year", F.year("period").cast("double"))


def category_funding_trend(spark: SparkSession, base: str) -> DataFrame:
    """Slope, R² and compound growth of yearly disclosed funding per category, 1996-2013."""
    first, last = (F.make_date(F.lit(year), F.lit(1), F.lit(1)) for year in (FIRST_YEAR, LAST_YEAR))
    t = trend(_rounds_with_category(spark, base), "funded_at", "disclosed_usd", "year", ["category"], first, last)
    return t.select("category", F.col("total").alias("total_usd"), "slope", "r2", "cagr")


def promising_categories(
    spark: SparkSession, base: str, first: int = 2004, last: int = 2013, min_rounds: int = 30, k: int = 5
) -> DataFrame:
    """Top categories by percent ranks of size, momentum and consistency of yearly funding."""
    series = _yearly_category_totals(spark, base, first, last)
    rounds = _rounds_with_category(spark, base).where(F.col("disclosed_usd").isNotNull())
    big = rounds.groupBy("category").agg(F.count("*").alias("_n")).where(F.col("_n") >= min_rounds)
    series = join_null_safe(series, big.select("category"), ["category"])
    top = promising_segments(series, "category", "year", "total", k=k)
    return top.select(
        "category", F.col("total").alias("total_usd"), "momentum", "consistency", "size_rank", "momentum_rank",
        "consistency_rank", "score", F.col("rank").cast("int"),
    )


def category_founding_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Outcomes of startups per category and founding year: how many were funded, acquired, closed or listed.

    Companies without a parseable founding date are left out. Shares are over
    the companies of the (category, founding year) cohort.
    """
    companies = companies_with_category(spark, base).withColumn("founded_year", F.year(parse_date("founded_at")))
    funded = current_rounds(spark, base).select("company_id").distinct().withColumn("_funded", F.lit(True))
    acquired = load(spark, base, "acquisitions").select(F.col("acquired_company_id").alias("company_id")).distinct()
    acquired = acquired.withColumn("_acquired", F.lit(True))
    c = companies.where(F.col("founded_year").isNotNull()).join(funded, "company_id", "left").join(acquired, "company_id", "left")
    n = F.count("*")
    out = c.groupBy("category", "founded_year").agg(
        n.alias("companies"),
        ratio(F.count_if(F.col("_funded")), n).alias("funded_share"),
        ratio(F.count_if(F.col("_acquired")), n).alias("acquired_share"),
        ratio(F.count_if(F.col("status") == "closed"), n).alias("closed_share"),
        ratio(F.count_if(F.col("status") == "ipo"), n).alias("ipo_share"),
    )
    return out.select("category", F.col("founded_year").cast("int"), "companies", "funded_share", "acquired_share", "closed_share", "ipo_share")


def _latest_acquisitions(acq: DataFrame) -> DataFrame:
    """The latest acquisition of each acquired company (acquired_at, nulls earliest, then id)."""
    return deduplicate(acq, ["acquired_company_id"], [F.col("acquired_at"), F.col("acquisition_id")])


def acquisition_multiples(spark: SparkSession, base: str) -> DataFrame:
    """Acquisition price against disclosed funding raised, per category of the acquired company."""
    acq = load(spark, base, "acquisitions").where(F.col("price_amount") > 1)
    deals = _latest_acquisitions(acq).select(F.col("acquired_company_id").alias("company_id"), F.col("price_amount").alias("usd"))
    rounds = current_rounds(spark, base).select("company_id", F.col("disclosed_usd").alias("usd"))
    per_company = investment_returns(rounds, deals, "company_id", "usd").where("invested > 0 and returned > 0")
    d = per_company.join(companies_with_category(spark, base).select("company_id", "category"), "company_id")
    agg = d.groupBy("category").agg(
        F.count("*").alias("deals"), F.sum("invested").alias("invested_usd"), F.sum("returned").alias("returned_usd")
    )
    agg = agg.withColumn("multiple", ratio("returned_usd", "invested_usd")).withColumn("roi", F.col("multiple") - 1)
    med = quantiles(d, ["category"], "multiple", {"median_multiple": 0.5})
    out = join_null_safe(agg, med, ["category"], "left")
    return out.select("category", "deals", "invested_usd", "returned_usd", "multiple", "roi", "median_multiple")


def category_cashflow_payback(spark: SparkSession, base: str) -> DataFrame:
    """Investors' yearly net flow per category, running balance and payback year."""
    out_flows = _rounds_with_category(spark, base).where(
        F.col("disclosed_usd").isNotNull() & F.col("funded_at").isNotNull()
    ).select("category", F.year("funded_at").alias("year"), (-F.col("disclosed_usd")).alias("flow"))
    cats = companies_with_category(spark, base).select(F.col("company_id").alias("acquired_company_id"), "category")
    in_flows = load(spark, base, "acquisitions").where(
        (F.col("price_amount") > 1) & F.col("acquired_at").isNotNull()
    ).join(cats, "acquired_company_id").select("category", F.year("acquired_at").alias("year"), F.col("price_amount").alias("flow"))
    cf = cumulative_cashflow(out_flows.unionByName(in_flows), "year", "flow", ["category"])
    return cf.select("category", F.col("year").cast("int"), "net", "balance", "payback")


def acquisition_roots(spark: SparkSession, base: str) -> DataFrame:
    """Ultimate owner of each acquired company, following chains of acquisitions."""
    acq = load(spark, base, "acquisitions")
    owners = _latest_acquisitions(acq).select(
        F.col("acquired_company_id").alias("company_id"), F.col("acquiring_company_id").alias("owner_id")
    )
    return ultimate_parents(owners, "company_id", "owner_id").select(
        "company_id", "owner_id", "root_id", F.col("depth").cast("int")
    )


def _company_dataset(spark: SparkSession, base: str) -> DataFrame:
    companies = companies_with_category(spark, base)
    entities = parse_types(companies, COMPANY_FIELDS).select(
        "company_id", "category", "status", "founded_on", "funding_total_usd",
        F.col("founded_on_failed").alias("founded_failed"), F.col("funding_total_usd_failed").alias("total_failed"),
    )
    acq = load(spark, base, "acquisitions")
    latest = F.max_by("price_amount", F.struct("acquired_at", "acquisition_id"))
    facts = {
        "rounds": (
            current_rounds(spark, base),
            "company_id",
            [
                F.count("*").alias("rounds"),
                F.sum("disclosed_usd").alias("raised_usd"),
                F.min("funded_at").alias("first_funded"),
                F.max("funded_at").alias("last_funded"),
            ],
        ),
        "acquired": (
            acq,
            "acquired_company_id",
            [F.count("*").alias("times_acquired"), latest.alias("_last_price")],
        ),
        "acquirer": (acq, "acquiring_company_id", [F.count("*").alias("acquisitions_made")]),
    }
    ds = build_dataset(entities, "company_id", facts, fill={"rounds": 0, "raised_usd": 0.0, "times_acquired": 0, "acquisitions_made": 0})
    return ds.withColumn("last_acquired_price", F.when(F.col("_last_price") != 0, F.col("_last_price"))).drop("_last_price")


COMPANY_DATASET_COLUMNS = [
    "company_id", "category", "status", "founded_on", "funding_total_usd", "rounds", "raised_usd",
    "first_funded", "last_funded", "times_acquired", "last_acquired_price", "acquisitions_made",
]


def company_dataset_job(spark: SparkSession, base: str, out_dir: str) -> str:
    """Write the company dataset partitioned by category, with parse-failure flags."""
    path = f"{out_dir}/company_dataset"
    ds = _company_dataset(spark, base).select(*COMPANY_DATASET_COLUMNS, "founded_failed", "total_failed")
    # Rebalanced by category: a large category is split over several writers, small ones are merged.
    write_dataset(ds, path, partition_by=["category"])
    return path


def startup_company_dataset(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One row per company with cleaned attributes, funding and acquisition measures (written, then read back)."""
    path = company_dataset_job(spark, base, out_dir or new_work_dir(spark, "startup_company_dataset"))
    return spark.read.parquet(path).select(*COMPANY_DATASET_COLUMNS)


def category_survival_curve(spark: SparkSession, base: str, last_year: int = LAST_YEAR) -> DataFrame:
    """The share of each category's founding cohorts still operating n years after founding.

    Closures are known to the end of ``last_year``, so a cohort's curve ends at the age
    that all its companies have reached by then. Being acquired or listed is no closure.
    """
    companies = parse_types(companies_with_category(spark, base), {"founded_on": ("founded_at", "date")})
    companies = companies.select("company_id", "category", "founded_on", F.year("founded_on").alias("founded_year")).where(F.col("founded_year") <= last_year)
    closures = load(spark, base, "company_closures").select("company_id", "closed_on")
    years = F.year("closed_on") - F.col("founded_year")
    # The first anniversary on or after the closure.
    end_age = years + (F.col("closed_on") > F.add_months("founded_on", years * 12)).cast("int")
    curve = cohort_survival(
        companies.join(closures, "company_id", "left"), ["category", "founded_year"], last_year - F.col("founded_year"), end_age
    )
    return curve.select("category", "founded_year", "age", F.col("members").alias("companies"), F.col("left").alias("operating"), "survival")


def funding_report(spark: SparkSession, base: str) -> DataFrame:
    companies = companies_with_category(spark, base)
    rounds = current_rounds(spark, base)
    acquired = load(spark, base, "acquisitions").select(F.col("acquired_company_id").alias("company_id")).distinct()
    per_company = build_dataset(
        companies.select("company_id", "category", "status"),
        "company_id",
        {"rounds": (rounds, "company_id", [F.count("*").alias("_rounds")])},
    ).join(acquired.withColumn("_acquired", F.lit(True)), "company_id", "left")
    agg = per_company.groupBy("category").agg(
        F.count("*").alias("companies"),
        F.count_if(F.col("_rounds") > 0).alias("funded"),
        ratio(F.count_if(F.col("_acquired")), F.count("*")).alias("acquired_share"),
        ratio(F.count_if(F.col("status") == "closed"), F.count("*")).alias("closed_share"),
    )
    amounts = rounds.where(F.col("disclosed_usd").isNotNull()).join(companies.select("company_id", "category"), "company_id")
    money = amounts.groupBy("category").agg(F.sum("disclosed_usd").alias("raised_usd"))
    med = quantiles(amounts, ["category"], "disclosed_usd", {"median_round_usd": 0.5})
    out = join_null_safe(join_null_safe(agg, money, ["category"], "left"), med, ["category"], "left")
    return out.select(
        "category", "companies", "funded", F.coalesce("raised_usd", F.lit(0.0)).alias("raised_usd"),
        "median_round_usd", "acquired_share", "closed_share",
    )


def startup_funding_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per category market report, written as a table and read back."""
    path = f"{out_dir or new_work_dir(spark, 'startup_funding_report')}/funding_report"
    funding_report(spark, base).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_company_table(
    spark: SparkSession, url: str, table: str = "COMPANIES", parts: int = 8, properties: dict | None = None,
    id_column: str = "company_id",
) -> DataFrame:
    """Read a company table from a relational database in ``parts`` parallel ranges of its id."""
    df = read_database(spark, url, table, split_on=id_column, parts=parts, properties=properties)
    return df.toDF(*[c.lower() for c in df.columns])


__all__ = [
    "acquisition_multiples",
    "acquisition_roots",
    "category_abc_tiers",
    "category_cashflow_payback",
    "category_code_normalize",
    "category_founding_cohorts",
    "category_funding_trend",
    "category_value_counts",
    "company_fields_parse",
    "company_funding_profile",
    "funding_by_year_type",
    "promising_categories",
    "round_key_check",
    "round_number_patterns",
    "round_reference_check",
    "round_type_transitions",
    "startup_company_dataset",
    "startup_funding_report",
]


# Equivalent SQL (DuckDB dialect, tables as views under their names) stating what
# each job returns; the test suite compares the Spark jobs with it.

# Shared pieces: normalised category, normalised round type and the current round versions.
_WS = r"[\s\x{00A0}\x{2007}\x{202F}\x{FEFF}]"
_CATEGORY = (
    rf"nullif(regexp_replace(lower(regexp_replace(category_code, '^{_WS}+|{_WS}+$', '', 'g')), '(?:{_WS}|_)+', '_', 'g'), '')"
)
_ROUND_TYPE = (
    rf"regexp_replace(lower(regexp_replace(funding_round_type, '^{_WS}+|{_WS}+$', '', 'g')), '{_WS}+', '-', 'g')"
)
CURRENT_ROUNDS_CTE = r"""
cur AS (
  SELECT *, CASE WHEN upper(currency_code) = 'USD' AND raised_amount > 0 THEN raised_amount END AS usd
  FROM funding_rounds
  QUALIFY row_number() OVER (PARTITION BY funding_round_id ORDER BY updated_at DESC NULLS LAST,
    company_id DESC NULLS LAST, funded_at DESC NULLS LAST, """ + _ROUND_TYPE + r""" DESC NULLS LAST, raised_amount DESC NULLS LAST,
    upper(currency_code) DESC NULLS LAST, participants DESC NULLS LAST, pre_money_valuation DESC NULLS LAST) = 1),
cat AS (SELECT company_id, """ + _CATEGORY + r""" AS category, status FROM companies)"""

CATEGORY_VALUE_COUNTS_SQL = r"""
SELECT category_code, count(*) AS companies, count(*) / sum(count(*)) OVER () AS share
FROM companies GROUP BY 1
"""

CATEGORY_NORMALIZE_SQL = "SELECT company_id, category_code AS raw_category, " + _CATEGORY + " AS category FROM companies"

COMPANY_FIELDS_SQL = r"""
WITH c AS (
  SELECT company_id,
         regexp_replace(founded_at, '^""" + _WS + "+|" + _WS + r"""+$', '', 'g') AS f,
         regexp_replace(funding_total, '^""" + _WS + "+|" + _WS + r"""+$', '', 'g') AS t
  FROM companies),
p AS (
  SELECT company_id,
         f IS NULL OR lower(f) IN ('', 'n/a') AS f_missing,
         t IS NULL OR lower(t) IN ('', 'n/a') AS t_missing,
         CAST(coalesce(try_strptime(f, '%Y-%m-%d'), try_strptime(f, '%d.%m.%Y'), try_strptime(f, '%Y/%m/%d')) AS DATE) AS fd,
         TRY_CAST(round(TRY_CAST(regexp_replace(t, '(?:""" + _WS + r"""|,)+', '', 'g') AS DECIMAL(38, 8)), 2) AS DECIMAL(18, 2)) AS td
  FROM c)
SELECT company_id,
       CASE WHEN NOT f_missing THEN fd END AS founded_on, NOT f_missing AND fd IS NULL AS founded_failed,
       CASE WHEN NOT t_missing THEN td END AS funding_total_usd, NOT t_missing AND td IS NULL AS total_failed
FROM p
"""

ROUND_KEY_CHECK_SQL = r"""
SELECT count(*) AS rows,
       count(*) FILTER (WHERE funding_round_id IS NULL) AS null_keys,
       count(DISTINCT funding_round_id) AS distinct_keys,
       (SELECT count(*) FROM (SELECT funding_round_id FROM funding_rounds WHERE funding_round_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS duplicated_keys,
       count(*) - count(DISTINCT funding_round_id) - count(*) FILTER (WHERE funding_round_id IS NULL) AS surplus_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM funding_rounds)) AS exact_copies
FROM funding_rounds
"""

REFERENCE_CHECK_SQL = r"""
WITH refs AS (
  SELECT 'funding_rounds.company_id' AS reference, company_id AS id FROM funding_rounds
  UNION ALL SELECT 'acquisitions.acquiring_company_id', acquiring_company_id FROM acquisitions
  UNION ALL SELECT 'acquisitions.acquired_company_id', acquired_company_id FROM acquisitions),
parents AS (SELECT DISTINCT company_id FROM companies WHERE company_id IS NOT NULL),
names AS (SELECT * FROM (VALUES ('funding_rounds.company_id'), ('acquisitions.acquiring_company_id'),
                                ('acquisitions.acquired_company_id')) t(reference))
SELECT n.reference,
  (SELECT count(*) FROM refs r WHERE r.reference = n.reference) AS child_rows,
  (SELECT count(*) FROM refs r WHERE r.reference = n.reference AND r.id IN (SELECT company_id FROM parents)) AS matched_rows,
  (SELECT count(*) FROM refs r WHERE r.reference = n.reference AND r.id IS NOT NULL
     AND r.id NOT IN (SELECT company_id FROM parents)) AS orphan_rows,
  (SELECT count(DISTINCT r.id) FROM refs r WHERE r.reference = n.reference AND r.id IS NOT NULL
     AND r.id NOT IN (SELECT company_id FROM parents)) AS orphan_ids,
  (SELECT count(*) FROM refs r WHERE r.reference = n.reference AND r.id IS NULL) AS null_refs,
  (SELECT count(*) FROM parents p WHERE p.company_id NOT IN
     (SELECT r.id FROM refs r WHERE r.reference = n.reference AND r.id IS NOT NULL)) AS childless_parents
FROM names n
"""

FUNDING_TIERS_SQL = "WITH " + CURRENT_ROUNDS_CTE + r""",
t AS (SELECT cat.category, sum(cur.usd) AS raised_usd FROM cur JOIN cat ON cat.company_id = cur.company_id
      WHERE cur.usd IS NOT NULL GROUP BY 1 HAVING sum(cur.usd) > 0),
s AS (SELECT *, raised_usd / sum(raised_usd) OVER () AS share FROM t),
c AS (SELECT *, coalesce(sum(share) OVER (ORDER BY raised_usd DESC, category ASC NULLS LAST
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cum_share_before,
             row_number() OVER (ORDER BY raised_usd DESC, category ASC NULLS LAST) AS rnk FROM s)
SELECT category, raised_usd, share, cum_share_before,
       CASE WHEN cum_share_before < 0.8 THEN 'A' WHEN cum_share_before < 0.95 THEN 'B' ELSE 'C' END AS tier,
       CAST(rnk AS INTEGER) AS rank
FROM c
"""

_YEARLY_TOTALS = r""",
r AS (SELECT cat.category, year(cur.funded_at) AS y, cur.usd FROM cur JOIN cat ON cat.company_id = cur.company_id
      WHERE cur.funded_at IS NOT NULL),
yrs AS (SELECT range AS y FROM range({lo}, {hi} + 1)),
g AS (SELECT cs.category, yrs.y, coalesce(sum(r.usd), 0.0) AS total
      FROM (SELECT DISTINCT category FROM r) cs CROSS JOIN yrs
      LEFT JOIN r ON r.category IS NOT DISTINCT FROM cs.category AND r.y = yrs.y GROUP BY 1, 2)"""

FUNDING_TREND_SQL = "WITH " + CURRENT_ROUNDS_CTE + _YEARLY_TOTALS.format(lo=1996, hi=2013) + r""",
pos AS (SELECT category, min(y) FILTER (WHERE total > 0) AS y0, max(y) FILTER (WHERE total > 0) AS y1 FROM g GROUP BY 1)
SELECT g.category, sum(g.total) AS total_usd,
       regr_sxy(g.total, g.y) / nullif(regr_sxx(g.total, g.y), 0) AS slope,
       regr_sxy(g.total, g.y) * regr_sxy(g.total, g.y) / nullif(regr_sxx(g.total, g.y) * regr_syy(g.total, g.y), 0) AS r2,
       CASE WHEN p.y1 > p.y0 THEN pow(max(g.total) FILTER (WHERE g.y = p.y1) / max(g.total) FILTER (WHERE g.y = p.y0),
                                      1.0 / (p.y1 - p.y0)) - 1 END AS cagr
FROM g JOIN pos p ON p.category IS NOT DISTINCT FROM g.category
GROUP BY g.category, p.y0, p.y1
"""

PROMISING_CATEGORIES_SQL = "WITH " + CURRENT_ROUNDS_CTE + _YEARLY_TOTALS.format(lo=2004, hi=2013) + r""",
big AS (SELECT cat.category FROM cur JOIN cat ON cat.company_id = cur.company_id WHERE cur.usd IS NOT NULL
        GROUP BY 1 HAVING count(*) >= 30),
gb AS (SELECT g.*, CASE WHEN g.total > lag(g.total) OVER (PARTITION BY g.category ORDER BY g.y) THEN 1.0
                        WHEN lag(g.total) OVER (PARTITION BY g.category ORDER BY g.y) IS NULL THEN NULL ELSE 0.0 END AS grew
       FROM g WHERE g.category IS NOT DISTINCT FROM g.category AND EXISTS
         (SELECT 1 FROM big WHERE big.category IS NOT DISTINCT FROM g.category)),
st AS (SELECT category, sum(total) AS total_usd,
              (regr_sxy(total, y) / nullif(regr_sxx(total, y), 0)) / nullif(avg(total), 0) AS momentum,
              avg(grew) AS consistency FROM gb GROUP BY 1),
rk AS (SELECT *, percent_rank() OVER (ORDER BY total_usd ASC NULLS FIRST) AS size_rank,
              percent_rank() OVER (ORDER BY momentum ASC NULLS FIRST) AS momentum_rank,
              percent_rank() OVER (ORDER BY consistency ASC NULLS FIRST) AS consistency_rank FROM st),
sc AS (SELECT *, (size_rank * 1.0 + momentum_rank * 1.0 + consistency_rank * 1.0) / 3.0 AS score FROM rk)
SELECT category, total_usd, momentum, consistency, size_rank, momentum_rank, consistency_rank, score,
       CAST(row_number() OVER (ORDER BY score DESC, category ASC NULLS LAST) AS INTEGER) AS rank
FROM sc QUALIFY rank <= 5
"""

FUNDING_BY_YEAR_TYPE_SQL = "WITH " + CURRENT_ROUNDS_CTE + r"""
SELECT CAST(year(funded_at) AS INTEGER) AS year, """ + _ROUND_TYPE + r""" AS funding_round_type,
       count(*) AS rounds, count(DISTINCT company_id) AS companies, count(usd) AS disclosed,
       sum(usd) AS raised_usd, quantile_cont(usd, 0.5) AS median_usd
FROM cur WHERE funded_at IS NOT NULL GROUP BY 1, 2
"""

COMPANY_FUNDING_PROFILE_SQL = "WITH " + CURRENT_ROUNDS_CTE + r"""
SELECT company_id, count(*) AS rounds, coalesce(sum(usd), 0.0) AS disclosed_usd, max(usd) AS largest_usd,
       min(funded_at) AS first_funded, max(funded_at) AS last_funded,
       CAST(max(funded_at) - min(funded_at) AS INTEGER) AS span_days
FROM cur GROUP BY 1
"""

ROUND_NUMBER_PATTERNS_SQL = "WITH " + CURRENT_ROUNDS_CTE + r""",
s AS (SELECT company_id, funded_at, usd,
             row_number() OVER w AS n, lag(funded_at) OVER w AS prev_at, lag(usd) OVER w AS prev_usd,
             lead(funding_round_id) OVER w IS NOT NULL AS has_next
      FROM cur WHERE funded_at IS NOT NULL
      WINDOW w AS (PARTITION BY company_id ORDER BY funded_at, funding_round_id))
SELECT CAST(n AS INTEGER) AS round_number, count(*) AS companies,
       avg(CASE WHEN has_next THEN 1.0 ELSE 0.0 END) AS raised_again_share,
       quantile_cont(CAST(funded_at - prev_at AS DOUBLE), 0.5) AS median_gap_days,
       quantile_cont(usd / prev_usd, 0.5) AS median_step_up
FROM s GROUP BY 1
"""

ROUND_TRANSITIONS_SQL = "WITH " + CURRENT_ROUNDS_CTE + r""",
s AS (SELECT """ + _ROUND_TYPE + r""" AS t,
             lead(""" + _ROUND_TYPE + r""") OVER (PARTITION BY company_id ORDER BY funded_at, funding_round_id) AS nt,
             lead(funding_round_id) OVER (PARTITION BY company_id ORDER BY funded_at, funding_round_id) AS nid
      FROM cur WHERE funded_at IS NOT NULL)
SELECT t AS from_type, nt AS to_type, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY t) AS probability
FROM s WHERE nid IS NOT NULL GROUP BY 1, 2
"""

ACQUISITION_MULTIPLES_SQL = "WITH " + CURRENT_ROUNDS_CTE + r""",
inv AS (SELECT company_id, coalesce(sum(usd), 0.0) AS invested FROM cur GROUP BY 1),
deals AS (SELECT * FROM acquisitions WHERE price_amount > 1
          QUALIFY row_number() OVER (PARTITION BY acquired_company_id ORDER BY acquired_at DESC NULLS LAST, acquisition_id DESC) = 1),
d AS (SELECT cat.category, inv.invested, deals.price_amount, deals.price_amount / inv.invested AS m
      FROM deals JOIN cat ON cat.company_id = deals.acquired_company_id
      JOIN inv ON inv.company_id = deals.acquired_company_id WHERE inv.invested > 0)
SELECT category, count(*) AS deals, sum(invested) AS invested_usd, sum(price_amount) AS returned_usd,
       sum(price_amount) / sum(invested) AS multiple, sum(price_amount) / sum(invested) - 1 AS roi,
       quantile_cont(m, 0.5) AS median_multiple
FROM d GROUP BY 1
"""

CASHFLOW_PAYBACK_SQL = "WITH " + CURRENT_ROUNDS_CTE + r""",
flows AS (
  SELECT cat.category, year(cur.funded_at) AS y, -cur.usd AS f FROM cur JOIN cat ON cat.company_id = cur.company_id
  WHERE cur.usd IS NOT NULL AND cur.funded_at IS NOT NULL
  UNION ALL
  SELECT cat.category, year(a.acquired_at), a.price_amount FROM acquisitions a JOIN cat ON cat.company_id = a.acquired_company_id
  WHERE a.price_amount > 1 AND a.acquired_at IS NOT NULL),
net AS (SELECT category, y, sum(f) AS net FROM flows GROUP BY 1, 2),
b AS (SELECT category, min(y) AS lo, max(y) AS hi FROM net GROUP BY 1),
g AS (SELECT b.category, unnest(range(b.lo, b.hi + 1)) AS y FROM b),
s AS (SELECT g.category, g.y, coalesce(net.net, 0.0) AS net FROM g
      LEFT JOIN net ON net.category IS NOT DISTINCT FROM g.category AND net.y = g.y),
bal AS (SELECT *, sum(net) OVER (PARTITION BY category ORDER BY y ROWS UNBOUNDED PRECEDING) AS balance FROM s),
c2 AS (SELECT *, balance >= 0 AND coalesce(min(balance) OVER (PARTITION BY category ORDER BY y
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) < 0, false) AS cand FROM bal)
SELECT category, CAST(y AS INTEGER) AS year, net, balance,
       cand AND sum(CAST(cand AS INTEGER)) OVER (PARTITION BY category ORDER BY y ROWS UNBOUNDED PRECEDING) = 1 AS payback
FROM c2
"""

OWNERSHIP_ROOTS_SQL = r"""
WITH RECURSIVE own AS (
  SELECT acquired_company_id AS company_id, acquiring_company_id AS owner_id FROM acquisitions
  QUALIFY row_number() OVER (PARTITION BY acquired_company_id ORDER BY acquired_at DESC NULLS LAST, acquisition_id DESC) = 1),
walk(company_id, cur, depth, seen) AS (
  SELECT company_id, owner_id, 1, [company_id] FROM own
  UNION ALL
  SELECT w.company_id, o.owner_id, w.depth + 1, list_append(w.seen, w.cur)
  FROM walk w JOIN own o ON o.company_id = w.cur WHERE NOT list_contains(w.seen, w.cur))
SELECT own.company_id, own.owner_id,
       CASE WHEN list_contains(w.seen, w.cur) THEN NULL ELSE w.cur END AS root_id,
       CAST(CASE WHEN list_contains(w.seen, w.cur) THEN len(w.seen) ELSE w.depth END AS INTEGER) AS depth
FROM walk w JOIN own ON own.company_id = w.company_id
WHERE list_contains(w.seen, w.cur) OR w.cur NOT IN (SELECT company_id FROM own)
"""

COMPANY_DATASET_SQL = "WITH " + CURRENT_ROUNDS_CTE + r""",
fields AS (""" + COMPANY_FIELDS_SQL.replace("\n", "\n  ") + r"""),
rnd AS (SELECT company_id, count(*) AS rounds, coalesce(sum(usd), 0.0) AS raised_usd,
               min(funded_at) AS first_funded, max(funded_at) AS last_funded FROM cur GROUP BY 1),
latest AS (SELECT acquired_company_id AS company_id, price_amount FROM acquisitions
           QUALIFY row_number() OVER (PARTITION BY acquired_company_id ORDER BY acquired_at DESC NULLS LAST, acquisition_id DESC) = 1),
cnt AS (SELECT acquired_company_id AS company_id, count(*) AS n FROM acquisitions GROUP BY 1),
made AS (SELECT acquiring_company_id AS company_id, count(*) AS n FROM acquisitions GROUP BY 1)
SELECT co.company_id, cat.category, co.status, fields.founded_on, fields.funding_total_usd,
       coalesce(rnd.rounds, 0) AS rounds, coalesce(rnd.raised_usd, 0.0) AS raised_usd, rnd.first_funded, rnd.last_funded,
       coalesce(cnt.n, 0) AS times_acquired,
       CASE WHEN latest.price_amount != 0 THEN latest.price_amount END AS last_acquired_price,
       coalesce(made.n, 0) AS acquisitions_made
FROM companies co JOIN cat ON cat.company_id = co.company_id JOIN fields ON fields.company_id = co.company_id
LEFT JOIN rnd ON rnd.company_id = co.company_id LEFT JOIN latest ON latest.company_id = co.company_id
LEFT JOIN cnt ON cnt.company_id = co.company_id LEFT JOIN made ON made.company_id = co.company_id
"""

FUNDING_REPORT_SQL = "WITH " + CURRENT_ROUNDS_CTE + r""",
fr AS (SELECT DISTINCT company_id FROM cur),
aq AS (SELECT DISTINCT acquired_company_id AS company_id FROM acquisitions),
base AS (SELECT cat.category, count(*) AS companies, count(fr.company_id) AS funded,
                count(aq.company_id) / count(*) AS acquired_share,
                count(*) FILTER (WHERE cat.status = 'closed') / count(*) AS closed_share
         FROM cat LEFT JOIN fr ON fr.company_id = cat.company_id LEFT JOIN aq ON aq.company_id = cat.company_id GROUP BY 1),
m AS (SELECT cat.category, sum(cur.usd) AS raised_usd, quantile_cont(cur.usd, 0.5) AS median_round_usd
      FROM cur JOIN cat ON cat.company_id = cur.company_id WHERE cur.usd IS NOT NULL GROUP BY 1)
SELECT base.category, companies, funded, coalesce(m.raised_usd, 0.0) AS raised_usd, m.median_round_usd,
       acquired_share, closed_share
FROM base LEFT JOIN m ON m.category IS NOT DISTINCT FROM base.category
"""

FOUNDING_COHORTS_SQL = "WITH " + CURRENT_ROUNDS_CTE + r""",
f AS (""" + COMPANY_FIELDS_SQL.replace("\n", "\n  ") + r"""),
fr AS (SELECT DISTINCT company_id FROM cur),
aq AS (SELECT DISTINCT acquired_company_id AS company_id FROM acquisitions),
c AS (SELECT cat.category, year(f.founded_on) AS y, cat.status, fr.company_id IS NOT NULL AS funded,
             aq.company_id IS NOT NULL AS acquired
      FROM cat JOIN f ON f.company_id = cat.company_id
      LEFT JOIN fr ON fr.company_id = cat.company_id LEFT JOIN aq ON aq.company_id = cat.company_id
      WHERE f.founded_on IS NOT NULL)
SELECT category, CAST(y AS INTEGER) AS founded_year, count(*) AS companies,
       count(*) FILTER (WHERE funded) / count(*) AS funded_share,
       count(*) FILTER (WHERE acquired) / count(*) AS acquired_share,
       count(*) FILTER (WHERE status = 'closed') / count(*) AS closed_share,
       count(*) FILTER (WHERE status = 'ipo') / count(*) AS ipo_share
FROM c GROUP BY 1, 2
"""

SURVIVAL_CURVE_SQL = r"""
WITH cat AS (SELECT company_id, """ + _CATEGORY + r""" AS category FROM companies),
f AS (""" + COMPANY_FIELDS_SQL.replace("\n", "\n  ") + r"""),
c AS (SELECT cat.category, f.founded_on, year(f.founded_on)::INTEGER AS y, x.closed_on
      FROM cat JOIN f USING (company_id) LEFT JOIN company_closures x USING (company_id) WHERE year(f.founded_on) <= 2013),
a AS (SELECT c.*, unnest(range(0, 2014 - y))::INTEGER AS age FROM c)
SELECT category, y AS founded_year, age, count(*) AS companies,
       count(*) FILTER (closed_on IS NULL OR closed_on > founded_on + to_years(age)) AS operating,
       count(*) FILTER (closed_on IS NULL OR closed_on > founded_on + to_years(age)) / count(*) AS survival
FROM a GROUP BY 1, 2, 3
"""

TOTALS_AS_KNOWN_SQL = r"""
WITH d AS (SELECT make_date(unnest(range(year(min(funded_at)) + 1, year(max(updated_at)) + 2)), 1, 1) AS report_date FROM funding_rounds),
v AS (SELECT d.report_date, r.*, row_number() OVER (PARTITION BY d.report_date, funding_round_id ORDER BY updated_at DESC,
        company_id DESC NULLS LAST, funded_at DESC NULLS LAST, """ + _ROUND_TYPE + r""" DESC NULLS LAST, raised_amount DESC NULLS LAST,
        upper(currency_code) DESC NULLS LAST, participants DESC NULLS LAST, pre_money_valuation DESC NULLS LAST) AS place
      FROM d JOIN funding_rounds r ON r.updated_at < d.report_date),
t AS (SELECT report_date, CAST(year(funded_at) AS INTEGER) AS funded_year, count(*) AS rounds,
             CAST(coalesce(sum(raised_amount) FILTER (WHERE upper(currency_code) = 'USD' AND raised_amount > 0), 0) AS DOUBLE) AS raised_usd
      FROM v WHERE place = 1 AND funded_at IS NOT NULL GROUP BY 1, 2)
SELECT t.*, t.raised_usd / nullif(l.raised_usd, 0) AS known_share
FROM t LEFT JOIN t l ON l.funded_year = t.funded_year AND l.report_date = (SELECT max(report_date) FROM d)
"""
