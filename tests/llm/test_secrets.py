"""All credentials in this file are synthetic test data."""

import re
import time
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from txrisk.llm import queries
from txrisk.llm.assignments import parse_bindings, propagate_literals
from txrisk.sources.tables import read_table

# Maps each input text to the secret literals it contains.
ASSIGNMENT_CASES = {
    'db_pass = "p@ss w0rd!"': ["p@ss w0rd!"],
    "const clientSecret: string = 'a!b2c3d4';": ["a!b2c3d4"],
    "signingKey := `k3y~mat3rial`": ["k3y~mat3rial"],
    '{"user": "bob", "privateKey": "MII\\"x9", "port": 5}': ['MII\\"x9'],
    "settings['SECRET_KEY'] = 'zq(8)!x'": ["zq(8)!x"],
    "$conf = ['pwd' => 'h4x#r'];": ["h4x#r"],
    "db:\n  host: local9\n  passphrase: t0p$ecret  # note\n": ["t0p$ecret"],
    "private_key: |\n  AAAA1\n  BBBB2\nnext: 1": ["AAAA1\n  BBBB2"],
    "export AWS_SECRET_ACCESS_KEY=wJal9/K7+bPx== && run": ["wJal9/K7+bPx=="],
    "Server=db;Uid=sa;Pwd=Sql#2019;": ["Sql#2019"],
    "<db><user>bob</user><password> x7!kq </password></db>": ["x7!kq"],
    '#define API_TOKEN "t-0!99"': ["t-0!99"],
    "mysql --user root --password r00t!x": ["r00t!x"],
    'client.setPassword("J4va#pw"); props.put("db.password", "pr0p$x")': [
        "J4va#pw",
        "pr0p$x",
    ],
    'token = os.environ.get("APP_TOKEN_NAME", "f@llb4ck")': ["f@llb4ck"],
    'conn = connect(host="h0st-1", password="kw!arg1")': ["kw!arg1"],
    'secret = (\n  "first#1"\n  "second#2"\n)': ["first#1", "second#2"],
    'It\'s simple: 🙂 # pwd = "old#one1"': ["old#one1"],
    'PASSPHRASE = """two\nlines"""': ["two\nlines"],
    "env:\n- name: DB_PASS\n  value: k8s!pw1\n- name: DB_HOST\n  value: h0st!one": [
        "k8s!pw1"
    ],
    '<add key="Mail.ApiKey2" value="n3t!cfg"/>': ["n3t!cfg"],
    "<property><name>fs.secret.key</name><value>h4d00p!x</value></property>": [
        "h4d00p!x"
    ],
    '[{"ParameterKey": "DbPwd", "ParameterValue": "st4ck#x"}]': ["st4ck#x"],
    'variable "db_pass" {\n  type = string\n  default = "t3rra#x"\n}': ["t3rra#x"],
    'user, pwd, host = "b0b#one", "tup!e2x", "h0st#one"': ["tup!e2x"],
    'var dbPass string = "g0pher#x"': ["g0pher#x"],
    'char pwd[] = "c#arr4y", passphrase[16] = "s1zed#x";': ["c#arr4y", "s1zed#x"],
    "CREATE USER a IDENTIFIED BY 'my$ql1'; ALTER ROLE b WITH PASSWORD 'pg#r0le';": [
        "my$ql1",
        "pg#r0le",
    ],
}
PROPAGATION_CASES = {
    'variable "seed" {\n  default = "v4r#ref"\n}\ndb_pass = var.seed': ["v4r#ref"],
    'a, b = "l3ft#x", "r1ght#x"\npwd = b': ["r1ght#x"],
    'a = "x9!kQ2"\nb = a\nunused = "z8!mP3"\npwd = b': ["x9!kQ2"],
    'head = "sk-4f!"; tail = "9Zq#x"; self.apiKey = head + tail': ["sk-4f!", "9Zq#x"],
    'v = "stale#1"\nv = "fresh#2"\npwd = v\nv = "later#3"': ["fresh#2"],
    't = "eyJ#9x"\nheaders = {"Authorization": f"Bearer {t}"}': ["eyJ#9x"],
    "db.pass=${shared}\nshared=l4ter!x": ["l4ter!x"],
    "base: &shared y4ml!x\npassphrase: *shared": ["y4ml!x"],
    'blob = "c2VjcmV0IQ=="\npwd = decode(blob, "utf-8")': ["c2VjcmV0IQ=="],
}
SECRET_FREE_TEXTS = [
    'password_file = "/run/keys/db1"\ntoken_url = "https://example.org/t"\nmax_tokens = 4096',
    'pwd = os.environ["DB_PWD_2"]\npassphrase = getpass("Enter it 2x: ")',
    'pwd = "${DB_PWD}"\napi_key = "<your key>"\ndb_pass = "changeme"\npassphrase = "********"',
    'if pwd == "typed#1": pass',
    "The key: patience. My pass = valid for 2 days, the bearer said.",
    'key = "name"\nmonkey = "Ab3$xyz9!"\nauthor = "J. Doe-2"\ncompass = "N0rth!"',
    "a = b\nb = a\npwd = a",
    "self.pwd = userInput\ncall(pwd=other)",
    "- name: DB_PASS\n  valueFrom: vault\n- id: 2\n  value: n0t!mine",
    'He was identified by "Agent-007!" at once.',
]
SYNTAX_FRAGMENTS = [
    *"()[]{},:=+\"'\n\\ &|$<>",
    "a",
    "pwd",
    "--x",
    "ENV",
    "setX",
    "'''",
    "&b ",
    "name",
    "value",
    " = ",
]
ADVERSARIAL_FRAGMENTS = [
    "pwd=",
    "pwd:",
    "pwd=(",
    "pwd = pwd + 'x'\n",
    "\\' ",
    "f('pwd', ",
    "<pwd>",
    "a.",
    "\n",
    "#a:",
    " a: |\n",
]
ADVERSARIAL_FRAGMENTS += ["a, ", "\na, b = ", "name: a\n", "type: a\n"]


def get_baseline_spans(text: str) -> list[str]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


@settings(max_examples=2_000)
@given(st.lists(st.sampled_from(SYNTAX_FRAGMENTS), max_size=20))
def test_parses_arbitrary_text_with_correct_literal_offsets(fragments):
    bindings = parse_bindings(text := "".join(fragments))
    for _, literal, _ in propagate_literals(bindings, list(range(len(bindings)))):
        assert text[literal.start : literal.end] == literal.text


@pytest.mark.parametrize("piece", ADVERSARIAL_FRAGMENTS)
def test_adversarial_input_parses_in_linear_time(piece):
    start_time = time.process_time()
    bindings = parse_bindings(f"so {piece * 50_000} on")
    assert (
        len(list(propagate_literals(bindings, list(range(len(bindings)))))) <= 50_000
        and time.process_time() - start_time < 5
    )
