import json
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from strata.plans import bulk_csv, spreadsheets
from strata.sources.archives import read_zipped_csv
from strata.sources.workbooks import read_workbooks


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)


def test_zipped_csv_buckets(spark, scratch_dir):
    # Made-up respondent rows: hyphens, leading zeros, no digits, too many digits, empty id.
    src = f"{scratch_dir}/archives"
    os.makedirs(f"{src}/sub")
    _zip(f"{src}/a.zip", {"one.csv": "rid,x\n000-12,a\nabc,b\n,c\n",
                          "notes.txt": "ignored", "dir/two.csv": "rid,x\n7,\n"})
    _zip(f"{src}/sub/b.zip", {"three.csv": "rid,x\n" + "9" * 25 + ",d\n0019,e\n"})
    rows = read_zipped_csv(spark, src).drop("source_file")
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(
        [("000-12", "a"), ("abc", "b"), (None, "c"), ("7", None), ("9" * 25, "d"), ("0019", "e")],
        key=str)
    stored = bulk_csv.load_buckets(spark, src, f"{scratch_dir}/out", "rid")
    got = {r.rid: r.partition_key for r in stored.collect()}
    assert got == {"000-12": 2, "abc": None, None: None, "7": 7, "9" * 25: None, "0019": 9}
    counts = bulk_csv.bucket_counts(stored, expected_rows=6)
    assert counts.agg(F.sum("rows")).first()[0] == 6
    with pytest.raises(RuntimeError):
        bulk_csv.bucket_counts(stored, expected_rows=7)


def _xlsx(path, sheets):
    """Minimal workbook; cells given as (ref, kind, value) with kind s (shared), i (inline), n."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    shared, parts, sheet_tags, rels = [], {}, [], []
    for k, (name, rows) in enumerate(sheets, start=1):
        xml_rows = []
        for r, cells in rows:
            out = []
            for ref, kind, value in cells:
                if kind == "s":
                    shared.append(value)
                    out.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
                elif kind == "i":
                    out.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
                else:
                    out.append(f'<c r="{ref}"><v>{value}</v></c>')
            xml_rows.append(f'<row r="{r}">{"".join(out)}</row>')
        parts[f"xl/worksheets/sheet{k}.xml"] = (
            f'<worksheet xmlns="{main}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
        sheet_tags.append(f'<sheet name="{name}" sheetId="{k}" r:id="rId{k}"/>')
        rels.append(f'<Relationship Id="rId{k}" Type="{rel}/worksheet" Target="worksheets/sheet{k}.xml"/>')
    parts["xl/workbook.xml"] = (f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                f'{"".join(sheet_tags)}</sheets></workbook>')
    parts["xl/_rels/workbook.xml.rels"] = f'<Relationships xmlns="{pkg}">{"".join(rels)}</Relationships>'
    parts["xl/sharedStrings.xml"] = (f'<sst xmlns="{main}">' +
                                     "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
    _zip(path, parts)


def test_workbooks(spark, scratch_dir):
    src = f"{scratch_dir}/books"
    os.makedirs(src)
    _xlsx(f"{src}/shop.xlsx", [
        ("items", [(1, [("A1", "s", "id"), ("B1", "i", "name"), ("C1", "s", "Column1")]),
                   (2, [("A2", "n", "1"), ("B2", "i", "bolt")]),
                   (3, [("A3", "n", "2"), ("C3", "s", "junk")])]),
        ("empty", []),
    ])
    cells = read_workbooks(spark, src)
    got = sorted((r.sheet, r.row, tuple(r.cells)) for r in cells.collect())
    assert got == [("items", 1, ("id", "name", "Column1")), ("items", 2, ("1", "bolt", None)),
                   ("items", 3, ("2", None, "junk"))]
    out = spreadsheets.workbooks_to_parquet(spark, src, f"{scratch_dir}/conv")
    tables = {r.sheet: r for r in out.collect()}
    assert set(tables) == {"items"}
    items = spark.read.parquet(tables["items"].path)
    assert items.columns == ["id", "name"]
    assert dict(items.dtypes)["id"] == "int"
    assert items.count() == 2


def test_sheet_names_and_cells_stay_text(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/books")
    for name, note in (("01", "two\nlines"), ("1", 'a "quoted", part\\'), ("2024-01-05", "\n")):
        _xlsx(f"{scratch_dir}/books/b{name}.xlsx", [
            (name, [(1, [("A1", "s", "id"), ("B1", "s", "note")]),
                    (2, [("A2", "n", "7"), ("B2", "s", note)])])])
    out = spreadsheets.workbooks_to_parquet(spark, f"{scratch_dir}/books", f"{scratch_dir}/conv")
    found = {r.sheet: [tuple(x) for x in spark.read.parquet(r.path).collect()]
             for r in out.collect()}
    assert found == {"01": [(7, "two\nlines")], "1": [(7, 'a "quoted", part\\')],
                     "2024-01-05": [(7, "\n")]}
