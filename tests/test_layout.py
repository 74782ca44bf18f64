"""The library and its tests stand alone: they import neither the entry registry nor the check folder."""

import pathlib
import re

ROOT = pathlib.Path(__file__).resolve().parent.parent


def test_no_imports_of_entry_or_checks():
    pattern = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.M)
    offenders = [
        str(p.relative_to(ROOT))
        for folder in ("ledgerlake", "tests")
        for p in (ROOT / folder).rglob("*.py")
        if pattern.search(p.read_text())
    ]
    assert offenders == []


def test_library_names_no_data_folder():
    offenders = [str(p.relative_to(ROOT)) for p in (ROOT / "ledgerlake").rglob("*.py") if "testdata" in p.read_text()]
    assert offenders == []
