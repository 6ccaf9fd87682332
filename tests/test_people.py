"""Jobs about the people behind tax ids."""

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from creditflow.plans import people
from creditflow.plans.preparation import prepare
from oracle import check_against_sql

# Made up for the test; it protects nothing.
SECRET = "test key"


@pytest.mark.parametrize("folder", ["odd_root", "sf_mid"])
@pytest.mark.parametrize("name", ["reapplication_changes", "tax_id_link_audit"])
def test_matches_sql(spark, request, folder, name):
    check_against_sql(spark, request.getfixturevalue(folder), people, name)


def test_check_digits(spark):
    # Made-up tax ids: the first two have fitting check digits.
    ids = ["52998224725", "11144477735", "52998224724", "11111111111", "5299822472500"]
    rows = spark.createDataFrame([(i,) for i in ids], "cpf string").select(people.valid_tax_id("cpf")).collect()
    assert [r[0] for r in rows] == [True, True, False, False, False]


def regions(rows, crowd):
    """Region of each (id, person, sex, decade, postal start), by plain loops."""
    left, placed = [r for r in rows if r[1]], {}
    for digits in (4, 3, 2, 1, 0):
        crowds = {}
        for _, person, sex, decade, postal in left:
            if postal is not None or not digits:
                crowds.setdefault((sex, decade, (postal or "")[:digits]), set()).add(person)
        for key, _, sex, decade, postal in left:
            if (postal is not None or not digits) and len(crowds[sex, decade, (postal or "")[:digits]]) >= crowd:
                placed[key] = (postal or "")[:digits]
        left = [r for r in left if r[0] not in placed]
    return placed


@pytest.mark.parametrize("folder", ["odd_root", "sf_mid"])
def test_extract_hides_people_in_crowds(spark, request, folder):
    root = request.getfixturevalue(folder)
    extract = people.shareable_extract_job(spark, root, secret=SECRET)
    got = {r.id_linha: r for r in extract.collect()}
    assert extract.count() == len(got)
    crowds = extract.groupBy("sexo", "decada", "regiao").agg(F.count_distinct("pseudonimo").alias("n"))
    assert all(r.n >= people.CROWD for r in crowds.collect())

    base = {r.id_linha: r for r in spark.read.parquet(f"{root}/base_analitica.parquet").collect()}
    rows = []
    for r in prepare(spark, root)[0].collect():
        line = base[r.id_linha]
        person = "".join(c for c in line.cpf or "" if c in "0123456789")
        born = line.prop_data_nascimento_titular or ""
        decade = int(born[6:]) // 10 * 10 if len(born) == 10 and born[6:].isdigit() else None
        rows.append((r.id_linha, person and person.zfill(11), r.sexo, decade, r.cep3))
    expected = regions(rows, people.CROWD)
    assert {key: r.regiao for key, r in got.items()} == expected
    for key, person, *_ in rows:
        if key in got:
            assert got[key].pseudonimo == hmac.new(SECRET.encode(), person.encode(), hashlib.sha256).hexdigest()


def test_pseudonyms_change_with_the_key(spark, odd_root):
    first, second = ({r.pseudonimo for r in people.shareable_extract_job(spark, odd_root).collect()} for _ in range(2))
    assert first and not first & second
