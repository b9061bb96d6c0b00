"""Days without valid rows, the ledger, and changes to stored tables that stop
or run twice.  Corrected and repeated rows are made up for the tests."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.frames import rows_of_spark
from yieldlens.operators.validate import FabDomain, with_valid
from yieldlens.plans import curation, maintenance
from yieldlens.plans.inputs import Inputs
from yieldlens.sources import landing, sinks

DAY = date(2026, 5, 3)
GOOD = '{{"event_id":"e{0}","chip_id":"Q410-{0}","chip_type":"Q410","fab":"KESTREL_N3","test_type":"eye_margin","measurement":0.5,"passed":true,"timestamp":"2026-05-0{0}T10:00:00"}}'
BAD = '{"event_id":"e9","chip_id":"nothing","fab":"KESTREL_N3","measurement":1}'


@pytest.fixture(scope="module")
def i(spark, sf0001):
    return Inputs(spark, sf0001)


@pytest.fixture()
def places(i, tmp_path):
    return i.families, i.fabs, str(tmp_path / "curated"), str(tmp_path / "dead")


def land(root, day, *lines):
    folder = root / "landing" / f"year={day.year}" / f"month={day.month:02d}" / f"day={day.day:02d}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "events-1.json").write_text("\n".join(lines))
    return str(root / "landing")


def test_days_without_valid_rows(spark, tmp_path, places):
    land(tmp_path, date(2026, 5, 2), GOOD.format(1), GOOD.format(2))
    land(tmp_path, DAY, BAD, BAD, "")
    root = land(tmp_path, date(2026, 5, 4), "", "  ")
    for _ in range(2):
        out = curation.catch_up_landing_days(spark, root, *places)
        ledger = [tuple(r) for r in out.orderBy("landing_date").collect()]
        assert [r[1:5] for r in ledger] == [(2, 2, 0, 0), (2, 0, 2, 1), (0, 0, 0, 0)]
    assert not any(r[5] for r in ledger)
    for _ in range(2):  # a retry doubles no dead letter
        curation.curate_landing_day(spark, root, DAY, *places)
    assert sinks.read_dead_letters(spark, places[3]).count() == 1
    # A day corrected to nothing leaves no row, in whichever partition it was.
    land(tmp_path, date(2026, 5, 2), "")
    curation.curate_landing_day(spark, root, date(2026, 5, 2), *places)
    assert sinks.curated_table(spark, places[2]).read().count() == 0
    with pytest.raises(curation.EmptyInputError):
        curation.curate_landing_day(spark, root, date(2026, 5, 9), *places)


def test_replay_moves_letters_once(spark, i, places):
    for _ in range(2):
        curation.curate(spark, i.raw, *places)
    curated, letters = sinks.curated_table(spark, places[2]), sinks.dead_letter_table(spark, places[3])
    old, held = curated.read().count(), Counter(rows_of_spark(sinks.read_dead_letters(spark, places[3])))
    fabs = FabDomain(i.fab_codes.union(spark.createDataFrame([("UNKNOWN",), ("HALCYON_N2",)], "fab string")))
    before = letters.version()
    added = maintenance.replay_dead_letters(letters, curated, i.families, fabs).count()
    assert added and curated.read().count() == old + added
    left = Counter(rows_of_spark(sinks.read_dead_letters(spark, places[3])))
    assert sum((held - left).values()) == 2 * added and not left - held
    assert with_valid(sinks.read_dead_letters(spark, places[3]), fabs).where("valid").count() == 0
    assert maintenance.replay_dead_letters(letters, curated, i.families, fabs).count() == 0
    # A replay that stopped before it took the letters out: they are back.
    now = letters.version()
    letters.publish(now, letters.write_run(letters.read(before)), None)
    curated.publish(curated.version(), None, notes={"replayed": {"letters": now.number + 1, "run": curated.version().notes["replayed"]["run"]}})
    assert maintenance.replay_dead_letters(letters, curated, i.families, fabs).count() == added
    assert curated.read().count() == old + added


def test_compaction_keeps_rows_and_stops(spark, i, places):
    curation.curate_by_day(spark, i.raw.where("day <= 5"), *places)
    table = sinks.curated_table(spark, places[2])
    rows, old = rows_of_spark(table.read()), table.read()
    assert maintenance.compact(table, rows_per_file=1000) > 0
    assert rows_of_spark(table.read()) == rows == rows_of_spark(old)
    assert {r.files for r in maintenance.files_per_partition(table).collect()} == {1}
    number = table.version().number
    assert maintenance.compact(table, rows_per_file=1000) == 0 and table.version().number == number


def test_withdrawn_tests_stay_out(spark, i, places, tmp_path):
    curation.curate(spark, i.raw, *places)
    table, apart = sinks.curated_table(spark, places[2]), sinks.curated_table(spark, str(tmp_path / "withdrawn"))
    order = ("KESTREL_N3", "eye_margin", date(2026, 5, 3), date(2026, 5, 9))
    gone = (F.col("fab") == order[0]) & (F.col("test_type") == order[1]) & F.col("event_date").between(*order[2:])
    hit, left = rows_of_spark(table.read().where(gone)), table.read().where(~F.coalesce(gone, F.lit(False))).count()
    for _ in range(2):
        maintenance.withdraw_tests(table, apart, *order)
        assert hit and rows_of_spark(apart.read()) == hit and table.read().count() == left
        curation.curate(spark, i.raw, *places)
        assert table.read().count() == left


def test_products_must_be_given_once(spark, i, places):
    twice = spark.createDataFrame([("Z990", "a", "1"), ("Z990", "b", "2")], "chip_type string, family string, launch_year string")
    with pytest.raises(ValueError):
        maintenance.backfill_families(sinks.curated_table(spark, places[2]), twice)
