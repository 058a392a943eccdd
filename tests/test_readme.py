import re
from pathlib import Path

from lendloom.sources.tables import read_table


def test_readme_example_runs(spark, rough_dir, tmp_path, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {
        "applications": read_table(spark, rough_dir, "application_train"),
        "cards": read_table(spark, rough_dir, "credit_card_balance"),
        "folder": tmp_path,
    }
    exec(example, namespace)
    assert "auc" in capsys.readouterr().out
