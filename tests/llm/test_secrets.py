"""Tests for secret scanning, using hand-written cases. All credentials in this file are fake."""

import time

import pytest

from reelhouse.llm.secrets import find_secrets, redact_secrets, with_secrets
from tests.helpers import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df


def extract_matched_text(text, literal):
    return [
        text[start:end]
        for kind, start, end, *_ in find_secrets(text)
        if (kind == "literal") == literal
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        ('😀 API_KEY\' :  "abc.de"', ["API_KEY' :  \"abc.de"]),
        ("token=abcde token:\tabcdef", []),
        # The first match is too short, and it consumes the key name of the second.
        ("secret:token: abcdefgh", []),
        ("ſecret=abcdefgh to\u212aen=abcdefgh", []),
        (f"AKIA{'Q' * 15} xAKIA{'7' * 16}x", [f"AKIA{'7' * 16}"]),
        (f"{'a' * 23} {'A' * 30} z{'0f' * 12}z", ["0f" * 12]),
        (f"passwd={'ab' * 12}", [f"passwd={'ab' * 12}", "ab" * 12]),
    ],
)
def test_detects_secret_patterns(text, expected):
    assert extract_matched_text(text, literal=False) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ('dbPwd: str = "k9!x Lq#2"', ["k9!x Lq#2"]),
        ("config['signing_key'] = 'it\\'s-a-key'", ["it\\'s-a-key"]),
        ('{"user": "ann-marie", "client.secret": "$9~wq!zz"}', ["$9~wq!zz"]),
        ("db:\n  passphrase: r4nd0m*Words\n  host: db7.internal", ["r4nd0m*Words"]),
        ('authToken := `zx!81~kk`\n:bearer => "qp@7&mm1"', ["zx!81~kk", "qp@7&mm1"]),
        (
            '#define MASTER_KEY "n0t~really"\n<pwd>als0 not</pwd>',
            ["n0t~really", "als0 not"],
        ),
        ('private_key = """line one\nline two"""', ["line one\nline two"]),
        (
            'a = "k9!x"\nb = a + "Lq#2"\nunused = "zzz111"\nself.password = b',
            ["k9!x", "Lq#2"],
        ),
        ('PART=w7Hq2\nexport DB_PASS="${PART}!x9"', ["w7Hq2", "${PART}!x9"]),
        ('pwd = "k9!"\npwd += "xLq#2"', ["k9!", "xLq#2"]),
        ('a=pwd="k9!" + "xLq#2"', ["k9!", "xLq#2"]),
        (
            r'{"cell": "user = \"ann-marie\"; pwd = \"k9!x Lq#2\"; port = 5432"}',
            ["k9!x Lq#2"],
        ),
        ('a = "k9!xLq#2"\na = read()\npwd = a', []),
        (
            'pwd = os.environ["DB_PASS_1"]\npwd = ask("type it 1x")\npwd = user_input',
            [],
        ),
        (
            'password_file = "/etc/k9!x"\ntokenizer = "k9!xLq#2"\nsort_key = "k9!xLq#2"',
            [],
        ),
        (
            'pwd = "<your password>"\npwd = "********"\npwd = "${FROM_VAULT}"\nif pwd == "k9!xLq#2":',
            [],
        ),
    ],
)
def test_detects_literals_propagated_to_sensitive_names(text, expected):
    assert extract_matched_text(text, literal=True) == expected


def test_constant_propagation_scales_to_long_chains():
    text = 'a = "k9!x"\n' + "a = a + a\n" * 20_000 + "pwd = a\n" * 2000
    assert extract_matched_text(text, literal=True) == ["k9!x"]
    assert extract_matched_text("a=" * 500_000 + " pwd=k9!xLq#2", literal=True) == [
        "k9!xLq#2"
    ]


@pytest.mark.parametrize(
    "unit, ending",
    [
        ('b=\\"', ""),
        ('b=x\\" ', ""),
        ('a="b="+', ""),
        ("a=", "("),
        ("a:", "["),
        ("a=", '"b"'),
    ],
)
def test_lexes_overlapping_assignments_in_linear_time(unit, ending):
    start_time = time.process_time()
    assert extract_matched_text(
        unit * 100_000 + ending + "; pwd=k9!xLq#2", literal=True
    ) == ["k9!xLq#2"]
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize(
    "opening", ["Environment=SECRET_KEY=", "Cookie: auth=", "env:private_key:"]
)
@pytest.mark.parametrize("length", [200, 300, 5000])
def test_detects_nested_secret_of_any_length(opening, length):
    secret = "k9/xLq+2Zw" * (length // 10)  # Fake credential.
    assert extract_matched_text(opening + secret, literal=True) == [secret]


@pytest.mark.parametrize("fields_before", [1, 1000])
def test_detects_secret_at_any_offset_in_long_line(fields_before):
    suffix = "k9!xLq#2" + "|step=done" * 1000  # Synthetic log line.
    assert extract_matched_text(
        "level=info|" * fields_before + "db_pwd=" + suffix, literal=True
    ) == [suffix]


@pytest.mark.parametrize("unit, blanks", [("a=", 100_000), ("b=$x+", 0)])
def test_nested_assignments_do_not_rescan_shared_suffix(unit, blanks):
    start_time = time.process_time()
    assert extract_matched_text(
        unit * 100_000 + " " * blanks + "; pwd=k9!xLq#2", literal=True
    ) == ["k9!xLq#2"]
    assert time.process_time() - start_time < 20


def test_scans_and_redacts_edge_case_rows(spark):
    text_with_secrets = "filler " * 200_000 + f"pwd = 'k9!xLq#2'; token={'a7c' * 8}."
    docs_df = create_documents_df(
        spark,
        [
            *[(None, text_with_secrets, 1)] * 2,
            *[(7, text, 2) for text in EDGE_CASE_TEXTS],
        ],
        "secrets int",
    )
    findings_df = with_secrets(docs_df).selectExpr(
        "doc_id", "secrets.kind", "secrets.name"
    )
    assert rows(findings_df) == [
        *[(None, ["literal", "assign", "hex", "literal"], ["pwd", None, None, "token"])]
        * 2,
        *[(7, [], [])] * len(EDGE_CASE_TEXTS),
    ]
    redacted_df = redact_secrets(docs_df)
    assert rows(redacted_df.filter("doc_id = 7"), *docs_df.columns) == rows(
        docs_df.filter("doc_id = 7")
    )
    assert (
        redacted_df.filter("doc_id IS NULL").first().text
        == "filler " * 200_000 + "pwd = '<SECRET>'; <SECRET>"
    )
