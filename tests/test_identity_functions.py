"""Primary-flag functions on identity lists built here, with null and empty lists."""

from stitchlake.functions.identity import primary_namespace, remove_primary

SCHEMA = "k int, identities array<struct<namespace:string,id:string,is_primary:boolean,auth_state:string>>"
ROWS = [
    (1, [("ECID", "e1", True, None), ("CRMID", "c1", False, "auth")]),
    (2, [("ECID", "e2", True, None), ("ECID", "e3", True, None), ("Email", "a@x", True, None)]),
    (3, [(None, "n1", True, None)]),
    (4, []),
    (5, None),
]


def flags(df):
    return {r["k"]: (None if r["ids"] is None else [e["is_primary"] for e in r["ids"]], r["p"]) for r in df.collect()}


def test_remove_by_namespace_id_and_all(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    by_ns = df.select("k", remove_primary("identities", "ECID").alias("ids")).select("k", "ids", primary_namespace("ids").alias("p"))
    assert flags(by_ns) == {1: ([False, False], None), 2: ([False, False, True], "Email"), 3: ([True], None),
                            4: ([], None), 5: (None, None)}
    by_id = df.select("k", remove_primary("identities", ident="e3").alias("ids")).select("k", "ids", primary_namespace("ids").alias("p"))
    assert flags(by_id)[2] == ([True, False, True], None)
    assert flags(by_id)[1] == ([True, False], "ECID")
    every = df.select("k", remove_primary("identities").alias("ids")).select("k", "ids", primary_namespace("ids").alias("p"))
    assert flags(every) == {1: ([False, False], None), 2: ([False, False, False], None), 3: ([False], None),
                            4: ([], None), 5: (None, None)}
