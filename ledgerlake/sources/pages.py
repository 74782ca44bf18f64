"""Decoders of pointer-encoded vendor pages: statements, ratios and profiles.

All pointer chasing happens inside one projection with higher-order functions, per page row.
Only the small resolved (item, period, value) structs are exploded, so the page's data array
is never copied onto every output row, and a bad payload simply resolves to nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.payloads import (
    as_int,
    as_int_list,
    as_text,
    data_of,
    deref,
    first_if_list,
    is_object,
    numeric_value,
    parse_nodes,
)

STATEMENT_HEADER_RE = r"([A-Z0-9]+) ([0-9]{4})"
ISO_DATE_RE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"


def _vget(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _has_key(v: Column, key: str) -> Column:
    m = F.try_variant_get(v, "$", "map<string,variant>")
    return F.coalesce(is_object(v) & F.map_contains_key(m, F.lit(key)), F.lit(False))


def _is_financial_node(n: Column) -> Column:
    d = data_of(n)
    return F.coalesce(
        (F.try_variant_get(n, "$.type", "string") == F.lit("data")) & (F.size(d) > 0) & _has_key(F.get(d, 0), "financialData"),
        F.lit(False),
    )


def _titles(d: Column) -> Column:
    """(key, title) pairs from objects {id, title}; last definition of a key wins on lookup."""

    def pair(x):
        id_ptr = as_int(_vget(x, "$.id"))
        title_ptr = as_int(_vget(x, "$.title"))
        return F.struct(as_text(deref(d, id_ptr)).alias("k"), as_text(deref(d, title_ptr)).alias("t"))

    pairs = F.transform(F.filter(d, lambda x: is_object(x)), pair)
    return F.filter(pairs, lambda p: p["k"].isNotNull() & p["t"].isNotNull())


def _title_of(titles: Column, key: Column) -> Column:
    hits = F.filter(titles, lambda p: p["k"] == key)
    return F.get(hits, F.size(hits) - 1)["t"]


def _text_of(v: Column) -> Column:
    """Text rendering of a scalar: strings as they are, numbers in JSON form."""
    return F.when(is_object(v) | F.schema_of_variant(v).startswith("ARRAY"), F.lit(None)).otherwise(
        F.try_variant_get(v, "$", "string")
    )


def _dedupe_first(arr: Column, key) -> Column:
    """Keep the first element of ``arr`` for each key value."""
    return F.filter(
        arr,
        lambda x, i: ~F.exists(F.slice(arr, 1, i), lambda y: F.coalesce(key(y) == key(x), F.lit(False))),
    )


def _financial_data(df: DataFrame, keep: list[str]) -> DataFrame:
    """Stage 1-2: the first financial data node's array ``d`` and its item map ``fmap``."""
    staged = df.select(*keep, F.get(F.filter(parse_nodes(F.col("payload")), _is_financial_node), 0).alias("_node"))
    staged = staged.select(*keep, data_of(F.col("_node")).alias("d"))
    staged = staged.select(*keep, "d", F.get(F.col("d"), 0).alias("d0"))
    return staged.select(
        *keep,
        "d",
        "d0",
        F.try_variant_get(deref(F.col("d"), as_int(_vget(F.col("d0"), "$.financialData"))), "$", "map<string,variant>").alias(
            "fmap"
        ),
    )


def _statement_periods(df: DataFrame, keep: list[str]) -> DataFrame:
    """Stage 3: parsed period of every column position, unparseable or repeated ones dropped."""
    d = F.col("d")
    fmap = F.col("fmap")
    staged = df.select(
        *keep,
        "d",
        "fmap",
        deref(d, as_int(_vget(F.col("d0"), "$.column"))).alias("_colobj"),
    )
    staged = staged.select(
        *keep,
        "d",
        "fmap",
        "_colobj",
        as_int_list(deref(d, as_int(_vget(F.col("_colobj"), "$.columns")))).alias("_collist"),
        F.transform(as_int_list(deref(d, as_int(F.element_at(fmap, F.lit("fiscalYear"))))), lambda j: _text_of(deref(d, j))).alias(
            "_years"
        ),
        F.transform(
            as_int_list(deref(d, as_int(F.element_at(fmap, F.lit("fiscalQuarter"))))), lambda j: _text_of(deref(d, j))
        ).alias("_quarters"),
    )
    years, quarters, col_list = F.col("_years"), F.col("_quarters"), F.col("_collist")
    zipped = F.when(
        F.size(quarters) == 1,
        F.transform(years, lambda y: F.concat_ws(" ", F.get(quarters, 0), y)),
    ).otherwise(
        F.transform(
            F.slice(years, 1, F.greatest(F.least(F.size(years), F.size(quarters)), F.lit(0))),
            lambda y, i: F.concat_ws(" ", F.get(quarters, i), y),
        )
    )
    from_columns = F.transform(col_list, lambda j: _text_of(_vget(deref(d, j), "$.t")))
    staged = staged.select(
        *keep,
        "d",
        "fmap",
        F.when(is_object(F.col("_colobj")) & col_list.isNotNull(), from_columns).otherwise(zipped).alias("_texts"),
    )
    periods = F.transform(
        F.col("_texts"),
        lambda h, i: F.struct(
            i.alias("i"),
            F.when(h.rlike(STATEMENT_HEADER_RE), F.regexp_extract(h, STATEMENT_HEADER_RE, 1)).alias("p"),
            F.regexp_extract(h, STATEMENT_HEADER_RE, 2).try_cast("int").alias("y"),
        ),
    )
    staged = staged.select(*keep, "d", "fmap", F.filter(periods, lambda s: s["p"].isNotNull()).alias("_periods"))
    return staged.select(
        *keep, "d", "fmap", _dedupe_first(F.col("_periods"), lambda s: F.struct(s["p"], s["y"])).alias("periods")
    )


def _items(df: DataFrame, keep: list[str], ratio: bool) -> DataFrame:
    """Stage 4: titled item keys of ``fmap`` with their value pointers."""
    d = F.col("d")
    staged = df.select(*keep, "d", "fmap", _titles(d).alias("_titles"))
    items = F.transform(
        F.map_entries(F.col("fmap")),
        lambda e: F.struct(
            _title_of(F.col("_titles"), e["key"]).alias("title"),
            as_int(e["value"]).alias("ptr"),
            as_int_list(deref(d, as_int(e["value"]))).alias("ptrs"),
        ),
    )
    staged = staged.select(*keep, "d", items.alias("_items"))
    if ratio:
        kept = F.filter(
            F.col("_items"),
            lambda t: t["title"].isNotNull()
            & (t["title"] != F.lit(""))
            & ~F.lower(t["title"]).isin("ttm", "last 12 months")
            & t["ptr"].isNotNull(),
        )
        return staged.select(*keep, "d", kept.alias("items"))
    kept = F.filter(
        F.col("_items"),
        lambda t: t["title"].isNotNull() & ~F.lower(t["title"]).contains("ttm") & t["ptrs"].isNotNull(),
    )
    staged = staged.select(*keep, "d", kept.alias("_kept"))
    return staged.select(*keep, "d", _dedupe_first(F.col("_kept"), lambda t: t["title"]).alias("items"))


def _dealt(pages: DataFrame) -> DataFrame:
    """The pages dealt evenly over all cores, four tasks each.

    Payloads compress so well that one task of a scan holds many thousands, and decoding them takes long.
    """
    return pages.repartition(4 * pages.sparkSession.sparkContext.defaultParallelism)


def statement_pages_decode(pages: DataFrame) -> DataFrame:
    """One row per (page, item, period) with a numeric value. Bad payloads give no rows."""
    keep = ["symbol", "statement_type", "mode", "landed_at"]
    staged = _financial_data(_dealt(pages), keep)
    staged = _statement_periods(staged, keep + ["d0"])
    staged = _items(staged, keep + ["periods"], ratio=False)
    d = F.col("d")
    cells = F.flatten(
        F.transform(
            F.col("items"),
            lambda t: F.transform(
                F.col("periods"),
                lambda s: F.struct(
                    t["title"].alias("item"),
                    s["p"].alias("period"),
                    s["y"].alias("year"),
                    numeric_value(first_if_list(deref(d, F.get(t["ptrs"], s["i"])))).alias("value"),
                ),
            ),
        )
    )
    return (
        staged.select(*keep, F.explode(cells).alias("c"))
        .filter(F.col("c.value").isNotNull())
        .select(
            *keep,
            F.col("c.item").alias("item"),
            F.concat(F.col("c.period"), F.lit("_"), F.col("c.year").cast("string")).alias("header"),
            F.col("c.period").alias("fiscal_period"),
            F.col("c.year").alias("fiscal_year"),
            F.col("c.value").alias("value"),
        )
    )


def ratio_pages_decode(pages: DataFrame) -> DataFrame:
    """One row per (symbol, landed_at, item, period_date); the first node and column win."""
    keep = ["symbol", "landed_at"]
    nodes = _dealt(pages).select(
        *keep, F.posexplode(F.filter(parse_nodes(F.col("payload")), _is_financial_node)).alias("node_idx", "_node")
    )
    staged = nodes.select(*keep, "node_idx", data_of(F.col("_node")).alias("d"))
    staged = staged.select(*keep, "node_idx", "d", F.get(F.col("d"), 0).alias("d0"))
    d = F.col("d")
    staged = staged.select(
        *keep,
        "node_idx",
        "d",
        F.try_variant_get(deref(d, as_int(_vget(F.col("d0"), "$.financialData"))), "$", "map<string,variant>").alias("fmap"),
    )
    cols = F.transform(
        as_int_list(deref(d, as_int(F.element_at(F.col("fmap"), F.lit("datekey"))))),
        lambda j, i: F.struct(
            i.alias("i"),
            F.try_to_date(F.regexp_extract(as_text(deref(d, j)), ISO_DATE_RE, 1), "yyyy-MM-dd").alias("dt"),
        ),
    )
    staged = staged.select(*keep, "node_idx", "d", "fmap", F.filter(cols, lambda c: c["dt"].isNotNull()).alias("cols"))
    staged = _items(staged, keep + ["node_idx", "cols"], ratio=True)
    cells = F.flatten(
        F.transform(
            F.col("items"),
            lambda t: F.transform(
                F.col("cols"),
                lambda c: F.struct(
                    c["i"].alias("col"),
                    t["title"].alias("item"),
                    c["dt"].alias("period_date"),
                    numeric_value(
                        first_if_list(
                            deref(d, F.when(t["ptrs"].isNotNull(), F.get(t["ptrs"], c["i"])).otherwise(t["ptr"] + c["i"]))
                        )
                    ).alias("value"),
                ),
            ),
        )
    )
    exploded = staged.select(*keep, "node_idx", F.explode(cells).alias("c")).filter(F.col("c.value").isNotNull())
    first = exploded.groupBy("symbol", "landed_at", F.col("c.item").alias("item"), F.col("c.period_date").alias("period_date")).agg(
        F.min(F.struct(F.col("node_idx"), F.col("c.col"), F.col("c.value"))).alias("m")
    )
    return first.select(
        "symbol",
        "landed_at",
        "item",
        F.concat(F.lit("Q"), F.quarter("period_date").cast("string"), F.lit("_"), F.year("period_date").cast("string")).alias(
            "header"
        ),
        "period_date",
        F.col("m.value").alias("value"),
    )


def profile_currency_decode(profiles: DataFrame) -> DataFrame:
    """Per symbol, the currency of its latest profile that gives one (NULL if none does)."""
    staged = profiles.select(
        "symbol",
        "landed_at",
        F.filter(
            parse_nodes(F.col("payload")),
            lambda n: F.coalesce(F.try_variant_get(n, "$.type", "string") == "data", F.lit(False)),
        ).alias("_nodes"),
    )
    found = F.transform(
        F.col("_nodes"),
        lambda n: F.struct(
            data_of(n).alias("d"),
            F.get(F.filter(data_of(n), lambda x: _has_key(x, "symbol") & _has_key(x, "currency")), 0).alias("o"),
        ),
    )
    staged = staged.select("symbol", "landed_at", F.get(F.filter(found, lambda s: s["o"].isNotNull()), 0).alias("_hit"))
    text = as_text(deref(F.col("_hit.d"), as_int(_vget(F.col("_hit.o"), "$.currency"))))
    decoded = staged.select("symbol", "landed_at", F.upper(F.regexp_replace(text, r"^\s+|\s+$", "")).alias("currency"))
    return decoded.groupBy("symbol").agg(
        F.max(F.when(F.col("currency").isNotNull(), F.struct("landed_at", "currency")))["currency"].alias("currency")
    )


def page_defect(payload: Column, needs_financial: bool) -> Column:
    """'null', 'invalid json', 'no data node' or NULL for a usable page payload."""
    parsed = F.try_parse_json(payload)
    nodes = F.try_variant_get(parsed, "$.nodes", "array<variant>")
    if needs_financial:
        ok = F.exists(nodes, _is_financial_node)
    else:
        ok = F.exists(
            nodes,
            lambda n: F.coalesce(
                (F.try_variant_get(n, "$.type", "string") == "data") & (F.size(data_of(n)) > 0), F.lit(False)
            ),
        )
    return (
        F.when(payload.isNull(), F.lit("null"))
        .when(parsed.isNull(), F.lit("invalid json"))
        .when(~F.coalesce(ok, F.lit(False)), F.lit("no data node"))
    )


def payload_quarantine(statement_pages: DataFrame, ratio_pages: DataFrame, profiles: DataFrame, screener: DataFrame) -> DataFrame:
    """Landed payloads that cannot be decoded, with the table they came from and why."""

    def bad(df, name, needs_financial):
        return df.select(
            F.lit(name).alias("source"), "symbol", "landed_at", page_defect(F.col("payload"), needs_financial).alias("reason")
        ).filter(F.col("reason").isNotNull())

    scr = screener.select(
        F.lit("screener_batches").alias("source"),
        "symbol",
        F.col("fetched_at").alias("landed_at"),
        F.when(~F.coalesce(F.schema_of_variant(F.try_parse_json("payload")).startswith("OBJECT"), F.lit(False)), F.lit("invalid json")).alias(
            "reason"
        ),
    ).filter(F.col("reason").isNotNull())
    return (
        bad(statement_pages, "statement_pages", True)
        .unionByName(bad(ratio_pages, "ratio_pages", True))
        .unionByName(bad(profiles, "profiles", False))
        .unionByName(scr)
    )
