"""All passwords, keys and tokens here are made up for the tests."""
import hashlib
import random
import re

from freshcast.llm.secrets import redact_secrets, secrets_report

ASSIGN = re.compile(r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd])|(?:[Pp][Aa][Ss][Ss][Ww][Dd])|(?:[Ss][Ee][Cc][Rr][Ee][Tt])|(?:[Tt][Oo][Kk][Ee][Nn])|(?:[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def reference(text):
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text or "") if len(m[2]) >= 12]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16]
    return spans


def test_known_forms_equal_the_patterns_and_random_strings_are_added(spark):
    rng = random.Random(4)
    of = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    base64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    bits = [lambda: f'token = "{of("0123456789abcdef", 40)}"', lambda: "AKIA" + of("ABCDEFG0123", rng.randint(10, 20)), lambda: "été été",
            lambda: "Api_Key:" + of(base64, rng.randint(8, 16)), lambda: "PASSWORD='token=secret: abcdefghijklmnop", lambda: "a" * 15, lambda: "deadbeef" * 3,
            lambda: "words and more words", lambda: "secret  :  x", lambda: "token=secret: \"longlonglonglong\""]
    rows = [(k, " ".join(rng.choice(bits)() for _ in range(rng.randint(0, 6))), 3) for k in range(150)]
    wanted = {k: of(base64, 48) for k in range(200, 240)}
    rows += [(k, f"før {body} end", 3) for k, body in wanted.items()]
    rows += [(k, f"see page-{k}-of-the-long-winded-manual-{k}-for-more", 3) for k in range(300, 340)]
    rows += [(400, None, 3), (401, "", 3), (402, "x" * 100_000, 3), (403, "ab12 " * 20_000, 3), (5, rows[5][1], 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, kind int")
    report = secrets_report(table)
    found = {r.doc_id: r for r in report.collect()}
    assert report.count() == len({r[0] for r in rows})
    for k, text, _ in rows:
        spans = sorted(reference(text), key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))
        assert [found[k].n_assign, found[k].n_access, found[k].n_hex] == [sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex")]
        assert found[k].base_sha256 == hashlib.sha256(",".join(f"{a}:{b}:{c}" for a, b, c in spans).encode()).hexdigest(), text
        assert {f"{a}:{b}:{c}" for a, b, c in spans} <= set(found[k].spans.split(",")) | {""}
    caught = sum("random:4:52" in found[k].spans for k in wanted)
    assert caught >= 0.9 * len(wanted)
    assert not any("random" in found[k].spans for k in range(300, 340))


def test_redaction_keeps_the_rest(spark):
    rows = [(1, "é token = 'abcdefabcdefabcdef' and ünder 0123456789abcdef0 end", "x"), (2, None, "y"), (3, "plain", "z")]
    found = {r.doc_id: r for r in redact_secrets(spark.createDataFrame(rows, "doc_id long, text string, first string")).collect()}
    assert found[1].text == "é [secret]' and ünder [secret] end"
    assert (found[2].text, found[3].text, found[3].first) == (None, "plain", "z")
