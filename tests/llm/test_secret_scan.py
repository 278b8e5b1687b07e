"""All credentials in these tests are fake."""

import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tallyhouse.llm.secret_scan import find_secrets, redact_secrets

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = (
    """token Api_Key ſecret toKen passwd = : " ' ''' AKIA MADEUP0123 0123456789ab
    😀 + ( ) < > ${x} x \\ | :// @""".split()
)


def reference_spans(text: str, full_match: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if full_match else group))
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@given(st.lists(st.sampled_from([*FRAGMENTS, " ", "\n"]), max_size=30).map("".join))
def test_pattern_findings_match_reference_and_all_spans_are_in_bounds(text):
    findings = find_secrets(text)
    assert [
        secret[:3] for secret in findings if secret.kind != "literal"
    ] == reference_spans(text)
    assert all(0 <= secret.start < secret.end <= len(text) for secret in findings)


@pytest.mark.parametrize(
    ("text", "literals"),
    [
        ('x = "m4de!up#1"\ny = x\ndb_pwd = y', ["m4de!up#1"]),
        (
            'a = "m4d"; b = a + \'e!up\'; this.authToken = b + "#2";',
            ["m4d", "e!up", "#2"],
        ),
        ('x = "m4de!up#1"\nx = "other!up#2"\npwd = x', ["other!up#2"]),
        ('x = "m4de!up#1"\nx = read()\npwd = x', []),
        ("BASE=m4de!up\nexport DB_PWD=${BASE}", ["m4de!up"]),
        ('tail = "up#3xyz"\ncredentials = f"m4de!{tail}"', ["up#3xyz", "m4de!"]),
        ('settings["signing_key"] = "m4de \\"up\\""', ['m4de \\"up\\"']),
        ('{"user": "someone", "passphrase": "päss 😀 w0rd"}', ["päss 😀 w0rd"]),
        ("db:\n  host: db1.test\n  pwd: m4de!up # old", ["m4de!up"]),
        ("- name: DB_PASSWORD\n  value: m4de!up", ["m4de!up"]),
        (
            '<add key="ClientSecret" value="m4de!up"/><password>als0!up</password>',
            ["m4de!up", "als0!up"],
        ),
        (
            '#define WIFI_PASS "m4de!up7"\nprivateKey := `als0!up`',
            ["m4de!up7", "als0!up"],
        ),
        (
            'let pwd: &str = "m4de!up"; $c = ["pwd" => \'als0!up\'];',
            ["m4de!up", "als0!up"],
        ),
        (
            'db.setPassword("m4de!up"); env.put("API_KEY", "als0!up"); checkPassword("n0t!this")',
            ["m4de!up", "als0!up"],
        ),
        ('url = "Server=db1;Pwd=m4de!up;Port=1"', ["m4de!up"]),
        ('PRIVATE_KEY = """m4de\nup!"""', ["m4de\nup!"]),
        ('pwd = (\n    "m4de!"\n    "up#1"\n)\n"not part of it"', ["m4de!", "up#1"]),
        (
            'pwd = "m4de" +\n  "!up"\n  + "#1" \\\n  "#2"\npassphrase = \\\n "als0!up"',
            "m4de !up #1 #2 als0!up".split(),
        ),
        ('x = "m4de!"\nx += "up#1"\npwd = x', ["m4de!", "up#1"]),
        ('pwd = a = b = "m4de!up"; c = "n0t!this"', ["m4de!up"]),
        (
            'var pwd string = "m4de!up"; char db_pwd[32] = "als0!up";',
            ["m4de!up", "als0!up"],
        ),
        ('pwd: Optional[str] = "m4de!up"\ndb.pwd <- "als0!up"', ["m4de!up", "als0!up"]),
        (
            "ENV DB_PWD m4de!up\nENV APP_PWD=als0!up \\\n  MODE=n0t!this",
            ["m4de!up", "als0!up"],
        ),
        (
            "private_key: |\n  m4de!up\n  als0!up\nmode: n0t!this",
            ["m4de!up\n  als0!up"],
        ),
        ('script: |\n  dsn = "Server=db1;Pwd=m4de!up"', ["m4de!up"]),
        ('"pwd":\n  "m4de!up",\ncredentials:\n  "user_name1": "someone"', ["m4de!up"]),
        (
            'db = "sql://me:m4de!up@db.test:5432/x"; see: ftp://me:als0!up@db.test now',
            ["m4de!up", "als0!up"],
        ),
        ('x = "m4de!up"; db = f"sql://me:{x}@db.test"', ["m4de!up"]),
        ("sql://user:password@db.test http://db.test:8080/me@home", []),
        ("Authorization: Bearer m4de.up_1\n", ["m4de.up_1"]),
        ("It isn't safe, so don't write pwd = 'm4de!up' anywhere.", ["m4de!up"]),
        (
            'password_file = "/etc/app1.conf"; public_key = "m4de!up"; sort_key = "column_12"; title = "m4de!up"',
            [],
        ),
        (
            'pwd = "<your password>"; pwd = "********"; pwd = getenv("HOME_12"); pwd = unknown; pwd = "${UNSET_1}"',
            [],
        ),
        ('note: pwd="m4de!up"; see: \'cut off pwd = "als0!up"', ["m4de!up", "als0!up"]),
        ('if pwd == "m4de!up": pass', []),
        ("The passphrase: remember2 write it down.", []),
    ],
)
def test_detects_literals_assigned_to_sensitive_names(text, literals):
    assert [
        text[secret.start : secret.end]
        for secret in find_secrets(text)
        if secret.kind == "literal"
    ] == literals


def test_score_increases_with_name_sensitivity():
    weak, strong = find_secrets('key = "m4de!up#123"; passphrase = "m4de!up#123"')
    assert weak.score < strong.score <= 1
    assert (
        len(
            find_secrets(
                'key = "m4de!up#123"; passphrase = "m4de!up#123"', min_score=0.8
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "unit",
    [
        "a=",
        "a-",
        "pwd = pwd + pwd;",
        'a="',
        "a='''",
        "a:b ",
        "x(",
        "<a>",
        "a=b.",
        "a=\\'",
    ]
    + ["a = ", "pwd += pwd;", " a: |\n", "a=://b:", "a=(", 'a:\n "'],
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    find_secrets('pwd = "m4de!up";' + unit * 40_000 + "( word")
    assert time.process_time() - start_time < 10
