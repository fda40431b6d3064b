"""Published documents and tables that several runs add to."""

import json
import os
from datetime import datetime

import pytest

from inkwell.plans import catalog
from inkwell.session import current_output, table_dir
from inkwell.sources.sinks import read_per_key


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_info_documents_hold_all_items_and_groups(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    found = {(r.kind, r.id): r.document for r in catalog.publish_info_documents(spark, data_dir).collect()}
    expected = {}
    without_nulls = lambda v: {k: without_nulls(x) for k, x in v.items() if x is not None} if isinstance(v, dict) else \
        [without_nulls(x) for x in v] if isinstance(v, list) else v
    for kind, rows in (("manga_info", catalog.manga_info(spark, data_dir)), ("group_info", catalog.group_info(spark, data_dir))):
        for row in rows.collect():
            expected[kind, row.id] = without_nulls(row.asDict(recursive=True))
    assert set(found) == set(expected)
    for key, document in found.items():
        (own,) = json.loads(document)
        for name, value in expected[key].items():
            if isinstance(value, datetime):
                assert datetime.fromisoformat(own.pop(name)).replace(tzinfo=None) == value
            else:
                assert own.pop(name) == value
        assert not own
    for kind in ("manga_info", "group_info"):
        files = read_per_key(spark, f"{current_output(spark, 'info')}/{kind}", "id").collect()
        assert {(kind, r.id): r.document for r in files} == {key: document for key, document in found.items() if key[0] == kind}


def test_unwrapping_twice_stages_entities_once(spark, data_root):
    for folder in ("sf0.001", "odd", "sf0.001"):
        found = catalog.unwrap_group_responses(spark, os.path.join(data_root, folder)).count()
    staged = spark.read.parquet(table_dir(spark, "group-staging")).where("response_id IS NOT NULL").groupBy("source").count().collect()
    assert len(staged) == 2 and found in [r["count"] for r in staged]
