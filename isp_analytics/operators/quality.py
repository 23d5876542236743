"""Data checks: keys, references, text limits, repeated rows and double bookings.

Parquet enforces no constraint, so the checks the back office relied on are
jobs that list the offending values.  Values are counted before they are shuffled, so a hot one
costs one partial row per partition, not a skewed partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isp_analytics.functions.expressions import CONN_ACTIVE
from isp_analytics.sources.tables import KEYS, PROVIDER_TABLES, REFERENCES, TEXT_LIMITS, ProviderTables

#: Names of the rules.
RULE_LENGTH, RULE_NULL_KEY, RULE_DUPLICATE_KEY, RULE_ORPHAN = "length", "null_key", "duplicate_key", "orphan"


def key_text(column: Column, dtype: T.DataType) -> Column:
    """A key value as text.  Doubles are written as their shortest exact decimal, without exponent."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = column.cast("string")
        plain = F.regexp_replace(
            F.regexp_replace(column.cast("decimal(38,30)").cast("string"), "0+$", ""), "\\.$", ".0"
        )
        return F.when(F.instr(text, "E") > 0, plain).otherwise(text)
    return column.cast("string")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are NULL or held by more than one row, with their row counts.

    Exact repeated rows count as duplicates.
    """
    dtype = df.schema[key].dataType
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col(key).isNull() | (F.col("row_count") > 1))
        .select(
            F.lit(table_name).alias("table_name"),
            key_text(F.col(key), dtype).alias("key_value"),
            "row_count",
            F.when(F.col(key).isNull(), F.lit("null")).otherwise(F.lit("duplicate")).alias("violation"),
        )
    )


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`check_primary_key` over several tables, each keyed by its first column."""
    return _union_all([check_primary_key(df, df.columns[0], name) for name, df in tables.items()])


def broken_rules(
    db: ProviderTables, tables=PROVIDER_TABLES, references=REFERENCES, with_keys: bool = True, with_limits: bool = True
) -> DataFrame:
    """Every value that breaks a key, reference or length rule: ``table_name, column_name, rule, id, text, row_count``.

    Each table is scanned once.  A row gives one mark for its key, one for every reference it holds and one for each
    rule that it breaks by itself.  A reference is marked under the table it points at, so that counting
    the marks of a value tells at once whether its key is missing or repeated; no join is needed.  Marks are
    counted before the shuffle, so a hot value costs one row per partition.
    """
    domain, slots, labels = {name: n for n, name in enumerate(PROVIDER_TABLES)}, dict.fromkeys(PROVIDER_TABLES, 1), {}
    marks: dict[str, list[Column]] = {name: [] for name in PROVIDER_TABLES}

    def mark(table: str, when: Column, place: tuple[int, int], value: Column | None = None, text: Column | None = None) -> None:
        none = F.lit(None)
        marks[table].append(F.when(when, F.struct(
            F.lit(place[0]).alias("domain"), F.lit(place[1]).alias("slot"),
            (none if value is None else value).cast("bigint").alias("id"), (none if text is None else text).cast("string").alias("text"),
        )))

    def alone(table: str, column: str, rule: str, when: Column, **value: Column) -> None:
        place = (len(domain) + len(labels), 0)
        labels[place] = (table, column, rule)
        mark(table, when, place, **value)

    parents = {ref.parent for ref in references}
    for name in PROVIDER_TABLES:
        key = F.col(KEYS[name])
        if name in parents or (with_keys and name in tables):
            mark(name, key.isNotNull(), (domain[name], 0), key)
        if with_keys and name in tables:
            labels[domain[name], 0] = (name, KEYS[name], RULE_DUPLICATE_KEY)
            alone(name, KEYS[name], RULE_NULL_KEY, key.isNull())
        for column, limit in TEXT_LIMITS.get(name, {}).items() if with_limits and name in tables else ():
            alone(name, column, RULE_LENGTH, F.length(column) > limit, text=F.col(column))
    for ref in references:
        column = F.col(ref.column)
        if ref.table not in tables:
            continue
        if ref.codes is not None:
            alone(ref.table, ref.column, RULE_ORPHAN, column.isNotNull() & ~column.isin(*ref.codes), value=column)
            continue
        place = (domain[ref.parent], slots[ref.parent])
        slots[ref.parent] += 1
        labels[place] = (ref.table, ref.column, RULE_ORPHAN)
        mark(ref.table, column.isNotNull(), place, column)

    found = _union_all([
        db.table(name).select(F.explode(F.array_compact(F.array(*columns))).alias("mark")).select("mark.*")
        for name, columns in marks.items() if columns
    ])
    numbers = range(max(slots.values()))
    counts = found.groupBy("domain", "id", "text").agg(*(F.count(F.when(F.col("slot") == n, 1)).alias(f"_{n}") for n in numbers))
    own_rule = F.col("domain") >= len(domain)
    broken = [F.when(F.col("_0") > F.when(own_rule, 0).otherwise(1), F.struct(F.lit(0).alias("slot"), F.col("_0").alias("row_count")))]
    broken += [
        F.when((F.col("_0") == 0) & (F.col(f"_{n}") > 0), F.struct(F.lit(n).alias("slot"), F.col(f"_{n}").alias("row_count")))
        for n in numbers[1:]
    ]
    # A short list, one entry for each rule.
    named = F.create_map(*(
        part for (place, slot), (table, column, rule) in labels.items()
        for part in (F.lit(place * len(numbers) + slot), F.struct(F.lit(table).alias("table"), F.lit(column).alias("column"), F.lit(rule).alias("rule")))
    ))
    rows = counts.select("domain", "id", "text", F.explode(F.array_compact(F.array(*broken))).alias("_broken"))
    rows = rows.withColumn("_rule", named[F.col("domain") * len(numbers) + F.col("_broken.slot")]).where("_rule is not null")
    return rows.select(
        F.col("_rule.table").alias("table_name"), F.col("_rule.column").alias("column_name"), F.col("_rule.rule").alias("rule"),
        "id", "text", F.col("_broken.row_count").alias("row_count"),
    )


def check_foreign_keys(db: ProviderTables, references=REFERENCES) -> DataFrame:
    """Orphaned references for every declared reference of the provider tables: values that name no parent row, with counts."""
    found = broken_rules(db, references=references, with_keys=False, with_limits=False)
    return found.select("table_name", "column_name", F.col("id").alias("value"), "row_count")


def payment_dedup(payment: DataFrame) -> DataFrame:
    """The payment extract with exact repeated rows removed.

    Copies share their ``payment_id``, so de-duplicating on the whole row only
    ever compares rows of one payment; the shuffle is keyed by the row hash and
    stays balanced even when one application holds many payments.
    """
    return payment.dropDuplicates()


def equipment_double_booking(db: ProviderTables) -> DataFrame:
    """Items linked to at least two distinct active connections at the same time."""
    active = db.service_connection.where(F.col("connection_status_id") == CONN_ACTIVE).select("connection_id")
    per_item = (
        db.connection_equipment.where(F.col("equipment_id").isNotNull())
        .select("equipment_id", "connection_id")
        .join(active, "connection_id", "left_semi")
        .groupBy("equipment_id")
        .agg(F.count_distinct("connection_id").alias("active_connections"))
        .where(F.col("active_connections") >= 2)
    )
    return per_item.join(db.equipment.select("equipment_id", "equipment_name", "model"), "equipment_id").select(
        "equipment_id", "equipment_name", "model", "active_connections"
    )


# ---------------------------------------------------------------------------
# Splitting tables into clean and quarantined rows.

def broken_keys(db: ProviderTables, tables=PROVIDER_TABLES) -> DataFrame:
    """The repeated keys of ``tables`` and the references in them that name no parent row: a short list if the tables are in order."""
    return broken_rules(db, tables, [ref for ref in REFERENCES if ref.codes is None], with_limits=False).select("table_name", "column_name", "rule", "id")


def _broken_ids(broken: DataFrame, name: str, column: str, rule: str, flag: str) -> DataFrame:
    """The values of one column that break ``rule``, as ``_id``, each with a true ``flag``."""
    here = (F.col("table_name") == name) & (F.col("column_name") == column) & (F.col("rule") == rule) & F.col("id").isNotNull()
    return broken.where(here).select(F.col("id").alias("_id"), F.lit(True).alias(flag))


def flag_rows(db: ProviderTables, name: str, broken: DataFrame) -> DataFrame:
    """Table ``name`` with ``_long`` and ``_orphan``: the columns breaking a length limit or a reference.

    References are looked up among the ``broken`` ones (see :func:`broken_keys`), not among all parent keys.
    """
    df = db.table(name)
    limits = TEXT_LIMITS.get(name, {})
    long_cols = [F.when(F.length(F.col(c)) > n, F.lit(c)) for c, n in limits.items()]
    df = df.withColumn("_long", F.filter(F.array(*long_cols), lambda c: c.isNotNull()) if long_cols
                       else F.array().cast("array<string>"))
    orphans = []
    for ref in REFERENCES:
        if ref.table != name:
            continue
        flag = f"_bad_{ref.column}"
        if ref.codes is not None:
            df = df.withColumn(flag, F.col(ref.column).isNotNull() & ~F.col(ref.column).isin(*ref.codes))
        else:
            missing = _broken_ids(broken, name, ref.column, RULE_ORPHAN, flag)
            df = df.join(missing, df[ref.column] == missing["_id"], "left").drop("_id")
        orphans.append(F.when(F.col(flag), F.lit(ref.column)))
    df = df.withColumn("_orphan", F.filter(F.array(*orphans), lambda c: c.isNotNull()) if orphans
                       else F.array().cast("array<string>"))
    return df.drop(*[c for c in df.columns if c.startswith("_bad_")])


def load_violations(db: ProviderTables, tables=PROVIDER_TABLES) -> DataFrame:
    """Every violation of the load rules: one row per table, column, rule and offending value.

    ``value`` is the offending text, key or reference as text (NULL for a NULL
    key); ``row_count`` counts the rows holding it.
    """
    value = F.coalesce("text", F.col("id").cast("string")).alias("value")
    return broken_rules(db, tables).select("table_name", "column_name", "rule", value, "row_count")


def quarantine(db: ProviderTables, name: str, broken: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split table ``name`` into clean rows and quarantined rows.

    A row is quarantined for a NULL key, an over-long text, a broken reference,
    or a key held by differing rows (every copy goes).  Of identical copies of
    one key, one stays clean and the others are quarantined as duplicates; rows
    without a key are no copies of each other.
    Returns ``(clean, quarantined)``; quarantined rows carry ``table_name``,
    ``row_key``, ``rule`` and the row itself as JSON in ``row``, one row per rule
    broken.  References are checked against the parent tables as given.

    Rows are told apart by the values in ``broken``, the result of :func:`broken_keys`, which is best stored before: Spark then knows
    its size, and while it is short, no table is shuffled to look its rows up.  Only rows that break a rule or share their key are compared.
    """
    broken = broken_keys(db, (name,)) if broken is None else broken
    base = db.table(name)
    columns = base.columns
    key = KEYS[name]
    repeated = _broken_ids(broken, name, key, RULE_DUPLICATE_KEY, "_repeated")
    # Clean and suspect rows come from the same lookups; where the broken values are too many to
    # broadcast, these shuffle the table, so their result is checkpointed.
    rows = flag_rows(db, name, broken).join(repeated, F.col(key) == F.col("_id"), "left").drop("_id").checkpoint()
    null_key = F.col(key).isNull()
    row_rules = null_key | (F.size("_long") > 0) | (F.size("_orphan") > 0)
    suspect = row_rules | F.col("_repeated").isNotNull()
    suspects = rows.where(suspect)
    variants = suspects.where("_repeated").groupBy(F.col(key).alias("_id")).agg(F.count_distinct(F.struct(*columns)).alias("_variants"))
    # These rows feed the clean rows and two kinds of quarantined rows.
    flagged = suspects.join(variants, F.col(key) == F.col("_id"), "left").drop("_id").checkpoint()
    differing = F.coalesce(F.col("_variants") > 1, F.lit(False))
    identical_copies = F.col("_variants") == 1
    one_of_each = flagged.where(~(row_rules | differing)).select(columns).dropDuplicates()
    clean = rows.where(~suspect).select(columns).unionByName(one_of_each)

    row_json = F.to_json(F.struct(*columns))
    rules = F.array(
        F.when(null_key, F.lit(RULE_NULL_KEY)),
        F.when(F.size("_long") > 0, F.lit(RULE_LENGTH)),
        F.when(F.size("_orphan") > 0, F.lit(RULE_ORPHAN)),
        F.when(differing, F.lit(RULE_DUPLICATE_KEY)),
    )
    breaking = flagged.select(
        F.lit(name).alias("table_name"),
        key_text(F.col(key), base.schema[key].dataType).alias("row_key"),
        F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"),
        row_json.alias("row"),
    )
    # Identical copies beyond the first are quarantined as duplicates, whatever else they break.
    extra_copies = (
        flagged.where(identical_copies)
        .select(columns)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            F.lit(name).alias("table_name"),
            key_text(F.col(key), base.schema[key].dataType).alias("row_key"),
            F.lit(RULE_DUPLICATE_KEY).alias("rule"),
            F.to_json(F.struct(*columns)).alias("row"),
            F.explode(F.array_repeat(F.lit(1), (F.col("_n") - 1).cast("int"))).alias("_one"),
        )
        .drop("_one")
    )
    return clean, breaking.unionByName(extra_copies)


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Rows quarantined per table, row key and rule."""
    return quarantined.groupBy("table_name", "row_key", "rule").agg(F.count(F.lit(1)).alias("row_count"))
