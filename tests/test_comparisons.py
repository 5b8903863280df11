"""Tag comparisons, reply flow and distinctive terms on hand-worked rows."""

import json
import math
from stancelens.sources.tables import read_evolving_submissions


def test_submissions_keep_fields_that_nobody_declared(spark, tmp_path):
    (tmp_path / "month=1").mkdir()
    (tmp_path / "month=1" / "a.json").write_text(json.dumps({"id": "a", "title": " Two\nlines ", "score": 3}) + "\n")
    (tmp_path / "b.json").write_text(json.dumps({"id": "b", "award": {"name": "x"}, "views": 7}) + "\n")
    got = read_evolving_submissions(spark, str(tmp_path))
    assert got.columns[-2:] == ["award", "views"] and "month" not in got.columns
    rows = {r.id: r for r in got.collect()}
    assert (rows["a"].title, rows["a"].views, rows["b"].award.name, rows["b"].title) == (" Two\nlines ", None, "x", None)
