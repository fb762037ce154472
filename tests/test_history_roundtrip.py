"""History files written and read back give exactly the rows written, whatever the cells hold."""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quoteflow.schema import RAW_FIELDS
from quoteflow.sinks.history_files import write_history
from quoteflow.sources.history_files import read_history

SCHEMA = "code string, line_no bigint, " + ", ".join(f"{f} string" for f in RAW_FIELDS)

cell = st.one_of(
    st.none(),
    st.just(""),
    st.text(alphabet='ab 0123456789.,;"\'\n\r\t%()/-+#\\Ngânhàđ€', max_size=12),
)
line = st.tuples(*[cell] * len(RAW_FIELDS))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["AAA", "BBB", "CCC"]), line), min_size=1, max_size=60))
def test_round_trip(spark, generated):
    counters = {}
    rows = []
    for code, cells in generated:
        counters[code] = counters.get(code, 0) + 1
        rows.append((code, counters[code], *cells))
    root = tempfile.mkdtemp(prefix="history-") + "/h"
    write_history(spark.createDataFrame(rows, SCHEMA), root, rows_per_file=7)
    back = sorted(map(tuple, read_history(spark, root).collect()), key=lambda r: (r[0], r[1]))
    assert back == sorted(rows, key=lambda r: (r[0], r[1]))
