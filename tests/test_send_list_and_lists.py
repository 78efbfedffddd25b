"""Campaign decisions by hand-written members, and assignments to list positions."""

from pyspark.sql import functions as F

from stitchlake.functions.paths import assign_path, record
from stitchlake.plans.audiences import send_decisions


def test_each_exclusion_reason_and_one_message_per_address(spark):
    # made-up contacts: one for each rule
    contacts = [("01", "a@x.org", "y"), ("02", "a@x.org", "y"), ("00", "a@x.org", "n"), ("03", None, "y"), ("04", "no at sign", "y"), ("05", "a@b@c", "y"),
                ("06", "a b@x.org", "y"), ("07", "b@x.org", None), ("08", "stop@x.org", "y"), ("09", "any@bad.org", "y"), ("10", "fine@bad.org", "y"),
                ("11", "both@x.org", "y"), ("12", "c@good.org", "y")]
    requests = [("suppress", "Email", " STOP@x.org"), ("suppress", "Domain", "Bad.org "), ("allow", "Email", "fine@bad.org"), ("suppress", "Email", "both@x.org"),
                ("allow", "Email", "both@x.org"), ("suppress", "Email", "c@good.org"), ("allow", "Domain", "good.org"), ("suppress", "Email", "bad.org")]
    members = [("m", c[0]) for c in contacts] + [("n", "02"), ("n", "99")]
    out = send_decisions(spark.createDataFrame(members, "audience_id string, crm_id string"),
                         spark.createDataFrame(contacts, "crm_id string, email string, consent string"),
                         spark.createDataFrame(requests, "kind string, namespace string, value string")).collect()
    got = {(r.audience_id, r.crm_id): (r.decision, r.email) for r in out}
    assert len(out) == len(members)
    want = {"00": "no_consent", "01": "send", "02": "duplicate", "03": "no_address", "04": "no_address", "05": "no_address", "06": "no_address",
            "07": "no_consent", "08": "suppressed", "09": "suppressed", "10": "send", "11": "send", "12": "send"}
    assert {c: got["m", c][0] for c in want} == want
    assert got["n", "02"] == ("send", "a@x.org") and got["n", "99"] == ("no_address", None) and got["m", "02"] == ("duplicate", None)


def test_assignments_to_list_positions(spark):
    schema = "id int, tags array<string>, orders array<struct<no:int, items:array<struct<sku:string, n:int>>>>, box struct<sizes:array<int>, name:string>"
    rows = [(1, ["a", "b"], [(7, [("x", 1), None])], ([1, 2], "k")), (2, None, None, None), (3, [None], [None], (None, "k"))]
    df = spark.createDataFrame(rows, schema)

    def after(path, value):
        top = path.split(".")[0]
        return [r[0] for r in assign_path(df, path, value).orderBy("id").select(F.to_json(F.struct(top), {"ignoreNullFields": "false"})).collect()]

    assert after("tags.[0]", F.lit("z")) == ['{"tags":["z","b"]}', '{"tags":["z"]}', '{"tags":["z"]}']
    assert after("tags.[5]", F.lit("z")) == ['{"tags":["a","b","z"]}', '{"tags":["z"]}', '{"tags":[null,"z"]}']
    assert after("box.sizes.[1]", F.col("id") * 10) == ['{"box":{"sizes":[1,10],"name":"k"}}', '{"box":{"sizes":[20],"name":null}}', '{"box":{"sizes":[30],"name":"k"}}']
    assert after("orders.[0].items.[1].n", F.lit(5)) == [
        '{"orders":[{"no":7,"items":[{"sku":"x","n":1},{"sku":null,"n":5}]}]}', '{"orders":[{"no":null,"items":[{"sku":null,"n":5}]}]}',
        '{"orders":[{"no":null,"items":[{"sku":null,"n":5}]}]}']
    assert after("orders.[9]", record(no=F.lit(1)))[0] == '{"orders":[{"no":7,"items":[{"sku":"x","n":1},null]},{"no":1,"items":null}]}'
