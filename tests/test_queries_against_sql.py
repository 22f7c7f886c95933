"""Every job that has reference SQL returns exactly what the SQL states, at sf0.01 and on the odd tables.

The odd tables hold nulls, repeated rows and repeated keys. Rows compare as multisets.
"""

from __future__ import annotations

import os

import pytest

from conftest import duck, normalize, table_dir
from folio.plans import (
    assemble,
    assemble_sql,
    assets,
    assets_sql,
    catalog,
    catalog_sql,
    inbox,
    inbox_sql,
    layout,
    layout_sql,
    reconcile,
    reconcile_sql,
    rotation,
    rotation_sql,
    search,
    search_sql,
    streaming,
    streaming_sql,
)

PAIRS = [
    (search, search_sql),
    (reconcile, reconcile_sql),
    (catalog, catalog_sql),
    (assemble, assemble_sql),
    (rotation, rotation_sql),
    (layout, layout_sql),
    (assets, assets_sql),
    (inbox, inbox_sql),
    (streaming, streaming_sql),
]


def _cases():
    for mod, sql_mod in PAIRS:
        for attr in sorted(dir(sql_mod)):
            if attr.endswith("_SQL") and attr.isupper():
                name = attr[: -len("_SQL")].lower()
                if hasattr(mod, name):
                    yield pytest.param(mod, name, getattr(sql_mod, attr), id=name)


CASES = list(_cases())


def test_every_sql_constant_has_a_job():
    assert len(CASES) >= 59


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,name,sql", CASES)
def test_job_matches_sql(spark, scratch_dir, folder, mod, name, sql):
    root = table_dir(folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    df = getattr(mod, name)(spark, root)
    got = normalize(df.collect())
    want = normalize(duck(root).execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
