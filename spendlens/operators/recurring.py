"""Recurring templates against what was really spent: due dates, the expenses that paid them, and regular
payments that have no template yet."""

from __future__ import annotations

import datetime as dt
import sys
from itertools import repeat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.columns import iso_date
from spendlens.operators.accounts import recurring_listing
from spendlens.operators.currency import convert_expenses
from spendlens.sources.rates import RateBook

# Ships this module's code with the tasks that match pairs, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Days, or else months, from one due date of a template to the next.
STEP_DAYS = {"Daily": 1, "Weekly": 7, "Bi-weekly": 14}
STEP_MONTHS = {"Monthly": 1, "Quarterly": 3, "Yearly": 12}
#: Days between the dates of a regular payment, from and to.
PACES = {"Daily": (1, 1), "Weekly": (6, 8), "Bi-weekly": (13, 15), "Monthly": (27, 32), "Quarterly": (88, 93),
         "Yearly": (364, 367)}
FEWEST_DATES = 4
PAID_WITHIN_DAYS, PAID_WITHIN_SHARE = 3, 0.1
REGULAR_KEYS = ["user_id", "category", "description", "currency", "amount"]


def _by_frequency(steps: dict[str, int]) -> Column:
    return F.coalesce(*(F.when(F.col("frequency") == name, step) for name, step in steps.items()))


def due_dates(recurring: DataFrame, until: dt.date) -> DataFrame:
    """One row per due date up to `until`: template_id, user_id, category, description, amount, due_date.

    Templates need an amount above 0, a known frequency and a start date. Months are counted from the start
    date, and a day that a month lacks becomes its last: a template of 31 January is due on 29 February and
    on 31 March again.
    """
    days, months = _by_frequency(STEP_DAYS), _by_frequency(STEP_MONTHS)
    last = F.least(F.col("end_date"), F.lit(until))  # skips a missing end date
    usable = recurring_listing(recurring).where("amount > 0 AND valid_frequency AND start_date IS NOT NULL")
    usable = usable.withColumn("last", last).where("start_date <= last")
    steps = F.coalesce(F.datediff("last", "start_date") / days, F.months_between("last", "start_date") / months + 1)
    n = F.explode(F.sequence(F.lit(0), F.floor(steps).cast("int")))
    due = F.coalesce(F.date_add("start_date", F.col("n") * days), F.add_months("start_date", F.col("n") * months))
    return usable.select("*", n.alias("n")).withColumn("due_date", due).where("due_date <= last").select(
        F.col("id").alias("template_id"), "user_id", "category", "description", "amount", "due_date")


def one_to_one(pairs: DataFrame, left: list[str], right: list[str], order: list[str], within: list[str] | None = None) -> DataFrame:
    """The pairs that stay when they are taken by `order` and any with a side already taken is skipped.

    `order` must tell all pairs apart; copies of a pair stay together. `within` names columns that two pairs with
    a side in common always share: each of these groups is gone through by itself, in one task. The pairs stream
    through it in order, and only the sides already taken are kept in memory.
    """
    within = within or []
    spread = pairs.repartition(*within) if within else pairs.repartition(1)

    def take(batches):
        group, last, lefts, rights = None, None, set(), set()
        for batch in batches:
            def rows(names):
                return zip(*(batch[name].to_pylist() for name in names)) if names else repeat((), len(batch))

            stays = []
            for own, a, b, place in zip(rows(within), rows(left), rows(right), rows(order)):
                if own != group:
                    group, last, lefts, rights = own, None, set(), set()
                free = place == last or (a not in lefts and b not in rights)
                if free:
                    last = place
                    lefts.add(a)
                    rights.add(b)
                stays.append(free)
            yield batch.filter(pa.array(stays, pa.bool_()))

    return spread.sortWithinPartitions(*within, *order).mapInArrow(take, pairs.schema)


def due_matches(recurring: DataFrame, expenses: DataFrame, users: DataFrame, book: RateBook, until: dt.date) -> DataFrame:
    """For every due date, the expense that paid it: template_id, user_id, due_date, amount, expense_id, paid_on.

    An expense can pay a due date of its user and exact category if it lies at most three days off and its
    amount, in the user's currency, within a tenth of the template's. Of several, the nearest in time wins, and
    no expense pays twice. Unpaid due dates have no expense_id.
    """
    dues = due_dates(recurring, until)
    near = F.explode(F.sequence(F.date_sub("due_date", PAID_WITHIN_DAYS), F.date_add("due_date", PAID_WITHIN_DAYS)))
    paid = convert_expenses(expenses, users, book).select(
        F.col("id").alias("expense_id"), "user_id", "category", iso_date("date").alias("paid_on"), "amount_converted")
    # Joined by day, so that the expenses of one large account are spread over tasks. Few templates make many due
    # dates, so these are never broadcast, however small the table of templates is.
    pairs = dues.withColumn("paid_on", near).hint("merge").join(paid, ["user_id", "category", "paid_on"])
    pairs = pairs.where(F.abs(F.col("amount_converted") - F.col("amount")) <= PAID_WITHIN_SHARE * F.col("amount")).select(
        "user_id", "category", F.abs(F.datediff("paid_on", "due_date")).alias("apart"), "due_date", "template_id", "expense_id", "paid_on")
    matched = one_to_one(pairs, ["template_id", "due_date"], ["expense_id"], ["apart", "due_date", "template_id", "expense_id"],
                         within=["user_id", "category"])
    return dues.join(matched.drop("apart", "user_id", "category"), ["template_id", "due_date"], "left").select(
        "template_id", "user_id", "due_date", "amount", "expense_id", "paid_on")


def regular_payments(expenses: DataFrame) -> DataFrame:
    """Payments that recur at a regular pace: REGULAR_KEYS, frequency, n_dates, first_date, last_date.

    Expenses belong together if all their keys are equal and set, with an amount above 0. They recur if they
    have at least four dates and every gap between neighbouring dates fits the same frequency.
    """
    dated = expenses.withColumn("day", iso_date("date")).where("amount > 0").dropna(subset=[*REGULAR_KEYS, "day"])
    days = dated.select(*REGULAR_KEYS, "day").distinct()  # so a group has no more rows than the calendar has days
    before = F.lag("day").over(Window.partitionBy(*REGULAR_KEYS).orderBy("day"))
    groups = days.withColumn("gap", F.datediff("day", before)).groupBy(*REGULAR_KEYS).agg(
        F.count("*").alias("n_dates"), F.min("day").alias("first_date"), F.max("day").alias("last_date"),
        F.min("gap").alias("least"), F.max("gap").alias("most"))
    frequency = F.coalesce(*(F.when((F.col("least") >= low) & (F.col("most") <= high), name) for name, (low, high) in PACES.items()))
    return groups.withColumn("frequency", frequency).where(F.col("frequency").isNotNull() & (F.col("n_dates") >= FEWEST_DATES)).select(
        *REGULAR_KEYS, "frequency", "n_dates", "first_date", "last_date")


def month_ahead(users: DataFrame, recurring: DataFrame, savings: DataFrame, month: dt.date) -> tuple[DataFrame, DataFrame]:
    """What each user has to pay and save in the month that starts on `month`, and the single payments due.

    savings: user_id, daily_savings, target_date. Days of the month from the target date on need no saving.
    left_over is what remains of the budget; it is NULL without a budget.
    """
    end = (month + dt.timedelta(days=32)).replace(day=1)
    payments = due_dates(recurring, end - dt.timedelta(days=1)).where(F.col("due_date") >= F.lit(month))
    bills = payments.groupBy("user_id").agg(F.count("*").alias("n_bills"), F.sum("amount").alias("bills"))
    days = F.greatest(F.datediff(F.least("target_date", F.lit(end)), F.lit(month)), F.lit(0))
    saved = savings.where("daily_savings > 0").groupBy("user_id").agg(F.sum(F.col("daily_savings") * days).alias("savings"))
    plan = users.withColumnRenamed("id", "user_id").join(bills, "user_id", "left").join(saved, "user_id", "left")
    plan = plan.fillna(0, ["n_bills", "bills", "savings"])
    left_over = F.when(F.col("budget") != 0, F.col("budget") - F.col("bills") - F.col("savings"))
    return plan.select("user_id", "currency", "budget", "n_bills", "bills", "savings", left_over.alias("left_over")), payments
