"""Whole documents, record repair, archive packages, file trees and growing files."""

from __future__ import annotations

import os
import random
import shutil
import tempfile

import pytest
from arkivist.streaming.tails import collect_results, complete_until


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


METADATA = """<?xml version="1.0"?>
<m:siardArchive xmlns:m="x"><!-- kept --><m:schemas><m:schema><m:folder>schema0</m:folder><m:tables>
<m:table><m:name>OTHER</m:name><m:folder>t1</m:folder><m:columns><m:column><m:name>A</m:name></m:column></m:columns></m:table>
<m:table><m:name>DOKFIL</m:name><m:folder>t2</m:folder><m:columns>%s</m:columns><m:rows>3</m:rows></m:table>
</m:tables></m:schema></m:schemas></m:siardArchive>"""
SCHEMA = """<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema"><xs:element name="table"><xs:complexType><xs:sequence>
<xs:element name="row" type="recordType"/></xs:sequence></xs:complexType></xs:element>
<xs:complexType name="recordType"><xs:sequence>%s</xs:sequence></xs:complexType></xs:schema>"""


def test_growing_files_give_each_record_once_over_restarts(spark):
    out = fresh()
    os.makedirs(f"{out}/in")
    text = 'a,b\n1,"x, ""q""\n\\ y"\n2,\n1,"x, ""q""\n\\ y"\n3," æ "\n'.encode()
    expected = [("w", "1", 'x, "q"\n\\ y')] * 2 + [("w", "2", None), ("w", "3", " æ ")]
    for start in range(0, len(text), 17):
        with open(f"{out}/in/w.csv", "ab") as f:
            f.write(text[start:start + 17])
        collect_results(spark, f"{out}/in", ["a", "b"], f"{out}/table", f"{out}/checkpoint")
    found = sorted(map(tuple, spark.read.parquet(f"{out}/table").collect()), key=str)
    assert found == sorted(expected, key=str)
    assert complete_until(f"{out}/in/w.csv", 0) == len(text)
