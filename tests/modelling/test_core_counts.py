"""A SparkSession has a fixed core count, so each fit runs in a separate subprocess."""

import subprocess
import sys
from pathlib import Path

FIT_FOREST_SCRIPT = """
import sys

from riskloom.modelling.classifiers import Forest
from riskloom.modelling.fitting import Layout, train, unscaled
from riskloom.session import build_session

rows = build_session(sys.argv[1]).range(600).selectExpr(
    "id AS sk_id_curr", "sin(id) AS a", "cos(3 * id) AS b", "int(sin(id) + sin(7 * id) > 0.5) AS target"
)
model = train(rows, unscaled(["a", "b"]), Forest(tree_count=5), layout=Layout(min_rows=150))
print(model.provenance.partitions, [row.probability for row in model.score(rows).orderBy("sk_id_curr").collect()])
"""


def test_multi_partition_forest_is_deterministic_across_core_counts():
    command = [sys.executable, "-c", FIT_FOREST_SCRIPT]
    repo_root = Path(__file__).parents[2]
    one_core_output, three_core_output = (
        subprocess.check_output(
            [*command, f"local[{cores}]"], cwd=repo_root, timeout=600
        )
        for cores in (1, 3)
    )
    assert one_core_output.startswith(b"4 [0.") and one_core_output == three_core_output
