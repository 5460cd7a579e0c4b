"""Backups and CSV exports: exact round trips over stored tables, plus hand-made odd files."""

import csv
import io
import json

import pandas as pd
import pytest

from spendlens import schemas
from spendlens.plans import backups
from spendlens.sources import backups as backup_files
from spendlens.sources.backups import export_backups, restore_backups
from spendlens.sources.exports import csv_lines, expenses_csv, write_user_files
from spendlens.sources.tables import Ledger

EXPENSE_COLUMNS = ["id", "user_id", "date", "amount", "category", "description", "currency", "tags"]


def _rows(pdf, columns):
    return sorted(tuple(None if (isinstance(v, float) and pd.isna(v)) else v for v in r)
                  for r in pdf[columns].itertuples(index=False, name=None))


def test_export_then_restore_gives_back_the_stored_rows(spark, odd):
    led = Ledger(spark, odd)
    docs = export_backups(led.users, led.expenses, led.recurring_expenses, led.financial_goals,
                          led.custom_categories)
    restored = restore_backups(docs.withColumnRenamed("user_id", "file_name"))
    assert restored["rejected"].count() == 0
    users = set(led.users.toPandas().id)
    stored = led.expenses.toPandas()
    stored = stored[stored.user_id.isin(users)]
    back = restored["expenses"].withColumn("date", restored["expenses"]["date_text"]).toPandas()
    assert _rows(back, EXPENSE_COLUMNS) == _rows(stored, EXPENSE_COLUMNS)
    names = led.custom_categories.toPandas()
    names = names[names.user_id.isin(users) & names.name.notna()].sort_values("id")
    got = restored["custom_categories"].toPandas().sort_values(["file_name", "position"])
    for user, group in names.groupby("user_id"):
        assert list(got[got.file_name == user].name) == list(group.name)


def test_every_user_gets_a_document_with_four_members(spark, sf0001):
    led = Ledger(spark, sf0001)
    docs = export_backups(led.users, led.expenses, led.recurring_expenses, led.financial_goals,
                          led.custom_categories).toPandas()
    assert len(docs) == led.users.count()
    for body in docs.body:
        doc = json.loads(body)
        assert set(doc) == {"expenses", "recurring_expenses", "financial_goals", "custom_categories"}
        assert set(doc["expenses"]) == {"id", "user_id", "Date", "Amount", "Category", "Description",
                                        "Currency", "Tags"}
        ids = doc["expenses"]["id"]
        assert list(ids) == [str(i) for i in range(len(ids))]
        assert [ids[k] for k in ids] == sorted(ids.values())


def test_documents_joined_from_pieces_hold_every_row_in_order(spark, sf0001, monkeypatch):
    monkeypatch.setattr(backup_files, "PIECE_ROWS", 3)
    led = Ledger(spark, sf0001)
    docs = export_backups(led.users, led.expenses, led.recurring_expenses, led.financial_goals, led.custom_categories)
    bodies = {r.user_id: json.loads(r.body) for r in docs.collect()}
    wanted = {}
    for row in sorted(led.expenses.collect(), key=lambda r: r.id):
        wanted.setdefault(row.user_id, []).append(row)
    assert max(map(len, wanted.values())) > 30
    for user, body in bodies.items():
        for display, column in backup_files.EXPENSE_FIELDS.items():
            cells = [(str(i), row[column]) for i, row in enumerate(wanted.get(user, []))]
            assert list(body["expenses"][display].items()) == cells


def test_restore_handles_odd_files(spark):
    # Made-up backup files for the test: one good, one with NaN and a quoted amount,
    # one cut off, one not an object, one with expenses as a list.
    good = {"expenses": {"id": {"0": "e1", "1": "e2"}, "user_id": {"0": "u1", "1": "u1"},
                         "Date": {"0": "2024-03-01", "1": "2024-02-30"}, "Amount": {"0": 100.0, "1": 12},
                         "Category": {"0": "Food", "1": "Café"}, "Description": {"0": "a \"b\"", "1": None},
                         "Currency": {"0": "USD", "1": "EUR"}, "Tags": {"0": None, "1": "x,y"}},
            "financial_goals": {"id": {"0": "g1"}, "user_id": {"0": "u1"}, "Name": {"0": ""},
                                "Target Amount": {"0": 10}, "Current Amount": {"0": 1.5},
                                "Target Date": {"0": "2024-05-01"}},
            "custom_categories": ["Pets", 3, None, "Food"]}
    nan_file = ('{"expenses": {"id": {"0": "e3", "1": "e4"}, "user_id": {"0": "u2", "1": "u2"}, '
                '"Amount": {"0": NaN, "1": "12.5"}}}')
    files = spark.createDataFrame([
        ("a.json", json.dumps(good)), ("b.json", nan_file), ("c.json", '{"expenses": {"id": {"0": "e9"'),
        ("d.json", "[]"), ("e.json", '{"expenses": [1, 2]}'), ("f.json", '{"expenses": {"id": []}}'),
    ], "file_name string, body string")
    r = restore_backups(files)
    rejected = dict(r["rejected"].toPandas().itertuples(index=False, name=None))
    assert rejected == {"c.json": "not_json", "d.json": "not_object", "e.json": "no_expenses",
                        "f.json": "bad_expenses"}
    e = r["expenses"].toPandas().set_index("id")
    assert e.loc["e1", "amount"] == 100.0 and str(e.loc["e1", "date"]) == "2024-03-01"
    assert pd.isna(e.loc["e2", "date"]) and e.loc["e2", "amount"] == 12.0
    assert e.loc["e2", "category"] == "Café" and e.loc["e1", "description"] == 'a "b"'
    assert pd.isna(e.loc["e3", "amount"]) and pd.isna(e.loc["e4", "amount"])
    assert sorted(r["custom_categories"].toPandas().itertuples(index=False, name=None)) == [
        ("a.json", 1, "Pets"), ("a.json", 4, "Food")]
    g = r["financial_goals"].toPandas()
    assert list(g.target_amount) == [10.0] and list(g.name) == [""]


def test_csv_export_reads_back_as_the_stored_rows(spark, odd):
    led = Ledger(spark, odd)
    out = expenses_csv(csv_lines(led.expenses)).toPandas()
    stored = led.expenses.toPandas()
    assert out.n_rows.sum() == len(stored)
    for user_id, n_rows, text in out.itertuples(index=False, name=None):
        assert text.endswith("\n")
        rows = list(csv.reader(io.StringIO(text, newline="")))
        assert rows[0] == ["id", "user_id", "Date", "Amount", "Category", "Description", "Currency", "Tags"]
        mine = stored[stored.user_id == user_id]
        assert [r[0] for r in rows[1:]] == sorted(mine.id) and len(rows) - 1 == n_rows
        text_cols = ["id", "user_id", "date", "category", "description", "currency", "tags"]
        want = sorted(tuple("" if v is None else v for v in t) for t in mine[text_cols].itertuples(index=False))
        got = sorted(tuple(r[i] for i in (0, 1, 2, 4, 5, 6, 7)) for r in rows[1:])
        assert got == want
        amounts = sorted((r[0], r[3]) for r in rows[1:])
        for (i, a), x in zip(amounts, mine.sort_values("id").amount):
            assert (a == "" and pd.isna(x)) or (a != "" and abs(float(a) - x) <= 0.005 and len(a.split(".")[1]) == 2)


def _backed_up_ledger(spark, folder):
    """Made-up tables: one stored row each, and backups of one owner, of two, of none, and one cut off."""
    rows = lambda *users: {"id": {str(i): f"{u}-{i}" for i, u in enumerate(users)},
                           "user_id": {str(i): u for i, u in enumerate(users)}, "Amount": {str(i): 5.5 for i in range(len(users))}}
    goal = {"id": {"0": "g-new", "1": "g-old"}, "user_id": {"0": "u1", "1": "u1"}, "Name": {"0": "Bike", "1": "Other"},
            "Target Amount": {"0": 300, "1": 1}}
    names = ["Pets", " ", "", "Pets", 3, None, ["x"], "Ünusual "]
    files = {
        "one.json": {"expenses": rows("u1", "u1"), "recurring_expenses": rows("u1"), "financial_goals": goal, "custom_categories": names},
        "two.json": {"expenses": rows("u2"), "recurring_expenses": rows("u3"), "custom_categories": ["Lost"]},
        "none.json": {"expenses": rows(), "custom_categories": ["Lost"]},
        "recurring.json": {"expenses": {}, "recurring_expenses": rows("u4"), "custom_categories": ["Boats"]},
    }
    bodies = [(name, json.dumps(body)) for name, body in files.items()] + [("cut.json", json.dumps(files["one.json"])[:-1])]
    stored = {"expenses": {"id": "u1-0", "user_id": "u1", "description": "stored"}, "recurring_expenses": {"id": "r", "user_id": "u1"},
              "financial_goals": {"id": "g-old", "user_id": "u1", "target_amount": 7.0}, "custom_categories": {"id": "c", "user_id": "u1", "name": "Pets"}}
    for table, row in stored.items():
        spark.createDataFrame([row], schemas.STORED[table]).write.parquet(f"{folder}/{table}.parquet")
    spark.createDataFrame(bodies, "file_name string, body string").write.parquet(f"{folder}/backup_files.parquet")


def test_backups_append_what_is_not_stored(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    _backed_up_ledger(spark, data)
    appended = backups.append_custom_categories(spark, data, out=out).collect()
    assert sorted((r.file_name, r.position, r.user_id, r.name) for r in appended) == [
        ("one.json", 1, "u1", "Pets"), ("one.json", 2, "u1", " "), ("one.json", 3, "u1", ""), ("one.json", 4, "u1", "Pets"),
        ("one.json", 8, "u1", "Ünusual "), ("recurring.json", 1, "u4", "Boats")]
    assert len({r.id for r in appended} | {"c"}) == 7
    written = Ledger(spark, out).custom_categories.collect()
    assert sorted((r.id, r.user_id, r.name) for r in written) == sorted(
        [("c", "u1", "Pets"), *((r.id, r.user_id, r.name) for r in appended)])
    expenses = {r.id: r.description for r in backups.append_expenses(spark, data).collect()}
    assert expenses == {"u1-0": "stored", "u1-1": None, "u2-0": None}
    goals = {r.id: float(r.target_amount) for r in backups.append_goals(spark, data).collect()}
    assert goals == {"g-old": 7.0, "g-new": 300.0}
    assert {r.id for r in backups.append_recurring(spark, data).collect()} == {"r", "u1-0", "u3-0", "u4-0"}


def test_appending_restored_rows_is_idempotent(spark, sf001):
    first = backups.append_expenses(spark, sf001)
    stored = Ledger(spark, sf001).expenses
    assert first.select("id").distinct().count() == first.count()
    assert first.count() >= stored.count()
    assert stored.join(first, "id", "left_anti").count() == 0


def test_csv_export_matches_reference_sql(spark, sf001):
    from tests.compare import assert_same, duck
    assert_same(backups.csv_export(spark, sf001), duck(sf001), backups.CSV_EXPORT_SQL, ["user_id"])


def test_csv_files_equal_the_returned_text(spark, odd, tmp_path):
    import glob
    import os

    out = str(tmp_path / "csv")
    result = backups.csv_export(spark, odd, out=out).toPandas().set_index("user_id")
    files = glob.glob(os.path.join(out, "files", "user_id=*", "*.txt"))
    assert len(files) == len(result)
    for path in files:
        user = os.path.basename(os.path.dirname(path))[len("user_id="):]
        with open(path, encoding="utf-8", newline="") as fh:
            assert fh.read() == result.loc[user, "csv"]


def test_csv_files_take_one_read_of_the_lines(spark, tmp_path, monkeypatch):
    """Also with a repeated id, empty values and a user whose name needs quotes."""
    from spendlens.sources import exports
    from spendlens.sources.tables import write_table

    rows = [("b", "u", None, None, None, None, None, None), ("a", "u", "2024-01-01", 1.005, "Food", "x\ny", "USD", ""),
            ("a", "u", "2024-01-01", 1.0, "Food", "", "USD", None), ("c", 'v,"w"', "no date", 2.0, "", "z", "EUR", "t")]
    folder, out, written = str(tmp_path / "ledger"), str(tmp_path / "csv"), []
    write_table(spark.createDataFrame(rows, schemas.STORED["expenses"]), folder, "expenses")
    monkeypatch.setattr(exports, "write_user_files", lambda texts, path: (written.append(texts), write_user_files(texts, path)))
    result = {r.user_id: r for r in backups.csv_export(spark, folder, out=out).collect()}
    assert {user: r.n_rows for user, r in result.items()} == {"u": 3, 'v,"w"': 1}
    files = spark.read.text(f"{out}/files", wholetext=True).collect()
    assert len(files) == 2 and all(sorted(f.value.splitlines()) == sorted(result[f.user_id].csv.splitlines()) for f in files)
    assert all(f.value.startswith(exports.CSV_HEADER + "\n") for f in files)
    leaves = written[0]._jdf.queryExecution().optimizedPlan().collectLeaves()
    read = [leaves.apply(i).relation().location().rootPaths().mkString() for i in range(leaves.size())]
    assert len([path for path in read if path.endswith("/lines.parquet")]) == 1


def test_user_files_read_back_with_their_users(spark, tmp_path):
    import glob

    users = ["u1", "a b", "x/y:z=%1", "{é}[^]", "#'\"*?\\", "..", "tab\tend"]
    texts = [(user, f"{user} {i}") for user in users for i in range(3)] + [(None, "no owner"), ("", "no name")]
    path = str(tmp_path / "files")
    write_user_files(spark.createDataFrame(texts, "user_id string, value string").coalesce(1), path)
    back = [(r.user_id, r.value) for r in spark.read.text(path).collect()]
    assert sorted(back, key=str) == sorted([t for t in texts if t[0]] + [(None, "no name")], key=str)
    assert [len(glob.glob(f"{folder}/*")) for folder in glob.glob(f"{path}/*")] == [1] * (len(users) + 1)
    with pytest.raises(FileExistsError):
        write_user_files(spark.createDataFrame(texts, "user_id string, value string"), path)


@pytest.mark.parametrize("job,table", [("append_expenses", "expenses"), ("append_recurring", "recurring_expenses"),
                                       ("append_goals", "financial_goals")])
def test_rerunning_on_the_written_table_adds_nothing(spark, sf001, tmp_path, job, table):
    import os

    first_out = str(tmp_path / "first")
    first = getattr(backups, job)(spark, sf001, out=first_out)
    again_in = tmp_path / "again_in"
    again_in.mkdir()
    for name in os.listdir(sf001):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(sf001, name), again_in / name)
    os.symlink(os.path.join(first_out, f"{table}.parquet"), again_in / f"{table}.parquet")
    second = getattr(backups, job)(spark, str(again_in), out=str(tmp_path / "second"))
    assert second.count() == first.count()
    assert first.select("id").distinct().count() == first.count()
