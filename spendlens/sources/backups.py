"""Backup documents: one JSON document per user, written and read back as tables.

A document holds ``expenses``, ``recurring_expenses`` and ``financial_goals``,
each laid out as ``{column: {row index: value}}`` under display column names,
and ``custom_categories`` as a list of names.

Reading explodes every column object into ``(file, table, column, index, value)``
rows and pivots them back into records with a grouped aggregation, so the cost
is linear in the document size and large documents spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import iso_date

# Display column names of each table in a backup document, with the stored column each holds.
EXPENSE_FIELDS = {"id": "id", "user_id": "user_id", "Date": "date", "Amount": "amount", "Category": "category",
                  "Description": "description", "Currency": "currency", "Tags": "tags"}
RECURRING_FIELDS = {"id": "id", "user_id": "user_id", "Amount": "amount", "Category": "category",
                    "Description": "description", "Frequency": "frequency", "Start Date": "start_date",
                    "End Date": "end_date"}
GOAL_FIELDS = {"id": "id", "user_id": "user_id", "Name": "name", "Target Amount": "target_amount",
               "Current Amount": "current_amount", "Target Date": "target_date"}
TABLE_FIELDS = {"expenses": EXPENSE_FIELDS, "recurring_expenses": RECURRING_FIELDS,
                "financial_goals": GOAL_FIELDS}
MONEY_FIELDS = {"amount", "target_amount", "current_amount"}
# Rows whose cells are turned into JSON text together.
PIECE_ROWS = 5_000

_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _vtype(v: Column) -> Column:
    return F.call_function("schema_of_variant", v)


def parse_backups(files: DataFrame) -> DataFrame:
    """``(file_name, doc, accepted, reason)``: a file is accepted when its body is a JSON
    object whose ``expenses`` value is an object of column objects."""
    doc = F.from_json("body", "variant")
    parsed = files.select("file_name", doc.alias("doc"))
    expenses = F.expr("try_variant_get(doc, '$.expenses', 'map<string,variant>')")
    columns_ok = F.forall(F.map_values(expenses), lambda v: _vtype(v).startswith("OBJECT"))
    reason = (F.when(F.col("doc").isNull(), "not_json")
              .when(~_vtype(F.col("doc")).startswith("OBJECT"), "not_object")
              .when(expenses.isNull(), "no_expenses")
              .when(~columns_ok, "bad_expenses"))
    return parsed.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def rejected_files(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("accepted")).select("file_name", "reason")


def _cells(accepted: DataFrame, table: str) -> DataFrame:
    """One row per cell of ``table``: file, display column, row index, and the value's type, text and number."""
    tbl = F.call_function("try_variant_get", F.col("doc"), F.lit(f"$.{table}"), F.lit("map<string,variant>"))
    cols = accepted.select("file_name", F.explode(tbl).alias("column", "colv"))
    cols = cols.where(F.col("column").isin(list(TABLE_FIELDS[table])))
    cells = cols.select("file_name", "column", F.explode(
        F.call_function("try_variant_get", F.col("colv"), F.lit("$"), F.lit("map<string,variant>")))
        .alias("idx", "v"))
    return cells.select("file_name", "column", "idx", _vtype(F.col("v")).alias("t"),
                        F.call_function("try_variant_get", F.col("v"), F.lit("$"), F.lit("string")).alias("s"),
                        F.call_function("try_variant_get", F.col("v"), F.lit("$"), F.lit("double")).alias("d"))


def restore_table(accepted: DataFrame, table: str) -> DataFrame:
    """Rows of one backed-up table: ``file_name``, ``row_index`` and per stored column
    ``<col>_text`` (text of any non-null value) plus ``<col>`` typed: strings as text,
    money as a finite number or NULL.  One row per entry of the table's ``id`` column."""
    fields = TABLE_FIELDS[table]
    cells = _cells(accepted, table)
    aggs = []
    for display, col in fields.items():
        hit = F.col("column") == display
        aggs.append(F.max(F.when(hit, F.struct("t", "s", "d"))).alias(col))
    rows = cells.groupBy("file_name", "idx").agg(*aggs).where(F.col("id").isNotNull())
    out = [F.col("file_name"), F.col("idx").try_cast("bigint").alias("row_index")]
    for col in fields.values():
        present = F.col(f"{col}.t").isNotNull() & (F.col(f"{col}.t") != "VOID")
        text = F.when(present, F.col(f"{col}.s"))
        if col in MONEY_FIELDS:
            is_num = F.coalesce(F.col(f"{col}.t").rlike(_NUMBER_TYPE), F.lit(False))
            d = F.col(f"{col}.d")
            out.append(F.when(is_num & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d).alias(col))
        else:
            out.append(text.alias(col))
        out.append(text.alias(f"{col}_text"))
    return rows.select(*out)


def restore_custom_categories(accepted: DataFrame) -> DataFrame:
    """``(file_name, position, name)`` for each string entry of ``custom_categories`` (1-based position)."""
    names = F.call_function("try_variant_get", F.col("doc"), F.lit("$.custom_categories"), F.lit("array<variant>"))
    items = accepted.select("file_name", F.posexplode(names).alias("p", "v"))
    return items.where(_vtype(F.col("v")) == "STRING").select(
        "file_name", (F.col("p") + 1).cast("int").alias("position"),
        F.call_function("variant_get", F.col("v"), F.lit("$"), F.lit("string")).alias("name"))


def restore_backups(files: DataFrame) -> dict[str, DataFrame]:
    """Parse backup files into restored tables plus the rejected files.

    Returns ``expenses`` (typed date and amount), ``recurring_expenses``,
    ``financial_goals``, ``custom_categories`` and ``rejected``.
    """
    parsed = parse_backups(files)
    accepted = parsed.where("accepted").select("file_name", "doc")
    exp = restore_table(accepted, "expenses")
    expenses = exp.select("file_name", "row_index", "id", "user_id", iso_date("date").alias("date"), "amount",
                          "category", "description", "currency", "tags", F.col("date").alias("date_text"))
    return {
        "expenses": expenses,
        "recurring_expenses": restore_table(accepted, "recurring_expenses"),
        "financial_goals": restore_table(accepted, "financial_goals"),
        "custom_categories": restore_custom_categories(accepted),
        "rejected": rejected_files(parsed),
    }


def _members(value: Column) -> Column:
    """The JSON text of an object or array without its brackets."""
    text = F.to_json(value)
    return F.substring(text, F.lit(2), F.length(text) - 2)


def _pieces(table: DataFrame, part: int, fields: dict[str, str]) -> DataFrame:
    """``(user_id, part, piece, texts)``: for every ``PIECE_ROWS`` rows of a user, in id order, the JSON members
    of each display column's object."""
    cols = list(fields.values())
    index = F.row_number().over(Window.partitionBy("user_id").orderBy(*cols)) - 1
    rows = table.where(F.col("user_id").isNotNull()).select(*cols, index.alias("index"))
    piece = F.floor(F.col("index") / PIECE_ROWS).cast("int").alias("piece")
    grouped = rows.groupBy("user_id", piece).agg(F.array_sort(F.collect_list(F.struct("index", *cols))).alias("rows"))
    indexes = F.col("rows.index").cast("array<string>")
    texts = F.array(*[_members(F.map_from_arrays(indexes, F.col(f"rows.{col}"))) for col in cols])
    return grouped.select("user_id", F.lit(part).alias("part"), "piece", texts.alias("texts"))


def export_backups(users: DataFrame, expenses: DataFrame, recurring: DataFrame, goals: DataFrame,
                   custom_categories: DataFrame) -> DataFrame:
    """``(user_id, body)``: one JSON backup document per users row, also for users with nothing stored.

    Row indexes count from 0 in ascending id order within the user; values are as
    stored (text as strings, money as numbers, NULL as null).  Custom category
    names are listed in category id order.  The document of one user is a single
    value.  It is joined from the finished texts of a few thousand rows each, so a
    large account needs memory for its text, but not for all its rows as objects.
    """
    tables = dict(zip(TABLE_FIELDS, (expenses, recurring, goals)))
    names = F.transform(F.array_sort(F.collect_list(F.struct("id", "name"))), lambda x: x["name"])
    pieces = custom_categories.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(names.alias("names")).select(
        "user_id", F.lit(len(tables)).alias("part"), F.lit(0).alias("piece"), F.array(_members(F.col("names"))).alias("texts"))
    for part, (name, table) in enumerate(tables.items()):
        pieces = pieces.unionByName(_pieces(table, part, TABLE_FIELDS[name]))
    listed = users.select(F.col("id").alias("user_id"), F.lit(-1).alias("part"), F.lit(0).alias("piece"),
                          F.array().cast("array<string>").alias("texts"))
    per_user = pieces.unionByName(listed).groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("part", "piece", "texts"))).alias("pieces"),
        F.count(F.when(F.col("part") == -1, 1)).cast("int").alias("n")).where("n > 0")
    per_user = per_user.select("user_id", "pieces", F.explode(F.array_repeat(F.lit(0), F.col("n"))))

    def text(part: int, at: int) -> Column:
        own = F.filter("pieces", lambda x: x["part"] == part)
        return F.array_join(F.transform(own, lambda x: x["texts"][at]), ",")

    body = []
    for part, (name, fields) in enumerate(TABLE_FIELDS.items()):
        for at, display in enumerate(fields):
            body += [F.lit((f'"{name}":{{' if at == 0 else "") + f'"{display}":{{'), text(part, at),
                     F.lit("}," if at + 1 < len(fields) else "}},")]
    return per_user.select("user_id", F.concat(F.lit("{"), *body, F.lit('"custom_categories":['), text(len(tables), 0),
                                               F.lit("]}")).alias("body"))
