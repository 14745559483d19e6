import pytest
from strata.operators.joins import find_references


# A made-up diff touching a modified, a new, a deleted and a binary file.
DIFF = """diff --git a/src/a.xml b/src/a.xml
index 1..2 100644
--- a/src/a.xml
+++ b/src/a.xml
@@ -1,2 +1,3 @@
 keep
-old
+new
+more
diff --git a/docs/new.md b/docs/new.md
new file mode 100644
--- /dev/null
+++ b/docs/new.md
@@ -0,0 +1 @@
+hello

diff --git a/gone.txt b/gone.txt
deleted file mode 100644
--- a/gone.txt
+++ /dev/null
@@ -1 +0,0 @@
-bye
diff --git a/img.png b/img.png
Binary files a/img.png and b/img.png differ
"""


def test_references_greatest_path_and_repo_scope(spark):
    names = spark.createDataFrame([("r1", "a.xml"), ("r1", "zzz.xml"), ("r2", "a.xml")],
                                  "repo string, name string")
    corpus = spark.createDataFrame(
        [("r1", "r1/x.xml", "uses a.xml"), ("r1", "r1/y.xml", "also a.xmlb"),
         ("r1", "r1/b.xml", "nothing"), ("r3", "r3/z.xml", "a.xml")],
        "repo string, path string, text string")
    got = {(r.repo, r.name): r.ref_path for r in find_references(names, corpus).collect()}
    assert got == {("r1", "a.xml"): "r1/y.xml"}
    small = {(r.repo, r.name): r.ref_path
             for r in find_references(names, corpus, names_per_scan=1).collect()}
    assert small == got


def test_references_with_numeric_and_odd_repo_names(spark):
    names = spark.createDataFrame([("007", "a.xml"), ("r/x y", "b.xml")], "repo string, name string")
    corpus = spark.createDataFrame([("007", "007/p", "see a.xml"), ("r/x y", "r/x y/q", "b.xml!")],
                                   "repo string, path string, text string")
    got = {(r.repo, r.name): r.ref_path for r in find_references(names, corpus).collect()}
    assert got == {("007", "a.xml"): "007/p", ("r/x y", "b.xml"): "r/x y/q"}
