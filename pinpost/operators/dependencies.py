"""Finding which columns of a table determine others, up to a share of exceptions."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinpost.session import write_and_read

MOST_EXCEPTIONS = 0.01
ROWS_PER_TASK = 10_000

Rule = tuple[frozenset[str], str]


def _frequent_values(rows: DataFrame, tasks: int) -> dict[str, DataFrame | None]:
    """The columns by which ``rows`` can be dealt over ``tasks`` tasks, most even first, each with its values that
    would overload a task (none: null).  Columns with most rows under such values are left out."""
    columns = [c for c in rows.columns if c != "n"]
    size, n_rows = rows.count() / tasks, F.count(F.lit(1))
    even = []
    for c in columns:
        values = write_and_read(rows.groupBy(F.col(c).alias("value")).agg(n_rows.alias("rows")).where(F.col("rows") > size), "frequent-values")
        held = values.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
        if held <= size * tasks / 2:
            even.append((held, c, values.select("value") if held else None))
    return {c: values for _, c, values in sorted(even, key=lambda x: x[0])}


def _kept(rows: DataFrame, rules: dict[int, Rule], dealt_by: str | None = None) -> DataFrame:
    """For each rule the largest number of rows that can stay (``_rule, n``).

    Rows are first added up for every set of columns that some rule uses, then each rule reads the counts of its set.
    If ``rows`` are dealt over the tasks by a determinant of all rules, they stay where they are."""
    columns = [c for c in rows.columns if c != "n"]
    bit = {c: 1 << i for i, c in enumerate(columns)}
    sets = {i: sum(bit[c] for c in {*x, y}) for i, (x, y) in rules.items()}
    wanted = rows.sparkSession.createDataFrame([(sets[i], i, y) for i, (_, y) in rules.items()], "_set long, _rule int, _dependent string")
    used = F.explode(F.array(*[F.lit(s).cast("long") for s in sorted(set(sets.values()))])).alias("_set")

    def only(condition) -> list:
        return [F.col(c) if c == dealt_by else F.when(condition(c), F.col(c)).alias(c) for c in columns]

    counted = (rows.select("*", used).select("_set", "n", *only(lambda c: F.col("_set").bitwiseAND(F.lit(bit[c])) != 0))
               .groupBy("_set", *columns).agg(F.sum("n").alias("n")))
    return (counted.join(F.broadcast(wanted), "_set").select("_rule", "n", *only(lambda c: F.col("_dependent") != c))
            .groupBy("_rule", *columns).agg(F.max("n").alias("n")).groupBy("_rule").agg(F.sum("n").alias("n")))


def exceptions(rows: DataFrame, total: int, rules: list[Rule], even: dict[str, DataFrame | None], tasks: int) -> dict[Rule, int]:
    """For each rule (determinants, dependent) the smallest number of rows to remove so that it holds.

    ``rows`` are distinct rows with their count ``n``.  Within rows that agree in the determinants, all but those
    with the most frequent dependent value have to go.  All rules are counted in one job.  Rows that agree in the
    determinants agree in each of them, so the rows are dealt once by one determinant for all rules that share it,
    instead of once for every rule.  Rows with a very frequent value of it are added up before they are dealt."""
    by: dict[str | None, dict[int, Rule]] = {}
    for i, (x, y) in enumerate(rules):
        by.setdefault(next((c for c in even if c in x), None), {})[i] = (x, y)
    parts = []
    for c, own in by.items():
        frequent = even.get(c)
        if frequent is not None:
            same = rows[c].eqNullSafe(frequent["value"])
            parts.append(_kept(rows.join(F.broadcast(frequent), same, "left_semi"), own))
        rest = rows if frequent is None else rows.join(F.broadcast(frequent), same, "left_anti")
        parts.append(_kept(rest.repartition(tasks, c), own, c) if c else _kept(rest, own))
    kept = {r["_rule"]: r["n"] for r in reduce(DataFrame.unionByName, parts).groupBy("_rule").agg(F.sum("n").alias("n")).collect()} if parts else {}
    return {rule: total - kept.get(i, 0) for i, rule in enumerate(rules)}


def attribute_dependencies(df: DataFrame, most_exceptions: float = MOST_EXCEPTIONS) -> DataFrame:
    """The smallest sets of columns that determine another one: ``determinants`` (names in the table's order,
    joined by commas), ``dependent`` and ``exceptions``, the number of rows that break the rule.

    A rule holds if at most the share ``most_exceptions`` of all rows breaks it.  Repeated rows each count, nulls
    are equal to each other, and so are 0 and -0.  The search goes from one determinant up
    and from all others down.  It leaves out sets of which a part is enough, and parts of sets that are not enough."""
    columns = df.columns
    rows = write_and_read(df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")), "distinct-rows")
    total = rows.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    limit = most_exceptions * total
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))
    even = _frequent_values(rows, tasks)
    known: dict[Rule, int] = {}
    found: dict[Rule, int] = {}

    def check(size: int) -> dict[Rule, int]:
        """The rules with ``size`` determinants that hold, of those that neither a part nor a larger set has settled."""
        broken = [rule for rule, n in known.items() if n > limit]
        rules = [(frozenset(x), y) for y in columns for x in combinations([c for c in columns if c != y], size)]
        left = [(x, y) for x, y in rules if not any(y == other and own <= x for own, other in found)
                and not any(y == other and x < own for own, other in broken)]
        known.update(exceptions(rows, total, [rule for rule in left if rule not in known], even, tasks))
        return {rule: known[rule] for rule in left if known[rule] <= limit}

    others = len(columns) - 1
    check(others)
    for size in range(1, others + 1):
        found |= check(size)
        if others - size > size:
            check(others - size)
    return df.sparkSession.createDataFrame([(",".join(c for c in columns if c in x), y, n) for (x, y), n in found.items()],
                                           "determinants string, dependent string, exceptions long")
