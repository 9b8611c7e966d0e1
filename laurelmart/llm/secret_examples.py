"""Synthetic training data for the secret tagger, built by injecting random credentials into corpus passages.

Real labelled secrets cannot be collected or stored. Instead, the passages provide examples of normal
corpus text, and the injected lines provide secrets and hard negatives that resemble them. Every
credential here is a string of random characters in a publicly documented format.
"""

from __future__ import annotations

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laurelmart.llm.frames import bounded_sample, with_arrow_columns
from laurelmart.llm.secret_patterns import SPANS, TAGGED, Span, pattern_spans
from laurelmart.llm.texts import iter_strings
from laurelmart.scratch import stage

# In a template, ``<a8-12>`` expands to 8 to 12 random characters from alphabet ``a``.
ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "u": string.ascii_letters + string.digits + "-_",
    "p": string.ascii_letters + 3 * string.digits + "!#$%&*",
    "c": string.ascii_uppercase + string.digits,
    "h": "0123456789abcdef",
    "d": string.digits,
    "l": string.ascii_lowercase,
}

# Distinctive secrets are recognisable from their format alone; generic ones need surrounding context.
DISTINCTIVE_SECRET_TEMPLATES = """ghp_<a36-36> gho_<a36-36> glpat-<u20-20> xoxb-<d10-12>-<d10-12>-<a24-24> sk_live_<a24-32>
    sk-<a32-48> AIza<u35-35> AKIA<c16-16> hf_<a34-34> eyJ<a17-33>.eyJ<a24-60>.<u43-43> <a32-48> <h32-64>""".split()
GENERIC_SECRET_TEMPLATES = (
    "<a10-24> <a16-32> <p10-18> <b40-40> <b22-42>== <h16-32> <c16-24>".split()
)

SECRET_LINES = """\
Authorization: Bearer {}
Authorization: Basic {}
curl -H "X-Api-Key: {}"
login --password {}
postgres://<l4-8>:{}@<l4-9>.example.com/<l3-6>
https://<l4-8>:{}@example.org
?access_token={}&page=<d1-2>
password = "{}"
passwd: {}
pwd={};
DB_PASS={}
export SECRET_KEY={}
aws_secret_access_key = {}
"client_secret": "{}",
api_key: '{}'
token = "{}"
auth = '{}'
private_key={}
credentials: {}
the password is {}
my key is {}
use the token {}
Passwort: {}
mot de passe : {}
contraseña: {}""".splitlines()

NON_SECRET_LINES = """\
password = os.environ["DB_PASSWORD"]
password: ********
token = None
token = get_token(user)
api_key: ${API_KEY}
api_key = YOUR_API_KEY
secret = ""
key: <l4-8>
Authorization: Bearer $TOKEN
the password is required
my key is lost
use the token below
a secret garden
getElementsByTagName(node)
AbstractSingletonProxyFactoryBean
MAX_RETRY_COUNT = <d1-2>
utf8 sha256 x86_64
<l16-34>
<d10-19>
<h8-8>-<h4-4>-<h4-4>-<h4-4>-<h12-12>
id: <h8-8>-<h4-4>-<h4-4>-<h4-4>-<h12-12>
commit <h7-10>
order <c6-10>
#<h6-6>
version = <d1-1>.<d1-2>.<d1-2>
20<d2-2>-0<d1-1>-1<d1-1>T1<d1-1>:<d2-2>:00Z
<l4-9>.<d2-2>@mail<d1-1>.example.com
+1 (<d3-3>) 555-<d4-4>
<d1-3>.<d1-3>.<d1-3>.<d1-3>
https://<l4-9>.example.org/<l3-8>/<d3-6>?page=<d1-1>
name = "<l5-14>"
timeout: <d2-4>
user=<l4-8>;
"host": "<l4-9>.example.net",""".splitlines()

CONFIG_FILES = (
    ".env",
    "settings.py",
    "config.yml",
    "app.json",
    "deploy.sh",
    "index.js",
    "setup.ini",
    None,
    None,
)
PROSE_FILES = ("notes.txt", "README.md", "page.html", None, None)

# Maximum length of a prose segment. Each example has up to six segments.
PASSAGE_CHARS = 160


def generate_secret_examples(docs: DataFrame, num_examples: int = 3_000) -> DataFrame:
    """Generate about ``num_examples`` rows of ``text``, ``path`` and ``spans`` from at most that many sampled documents.

    Fixed-pattern matches in a passage are also labelled, so real secrets do not become negative examples.
    """
    sample_df = bounded_sample(docs.select("text"), num_examples, docs.count())
    source_df = sample_df.union(docs.sparkSession.range(0, 1, 1, 1).select(F.lit("")))
    replica_index = F.explode(
        F.sequence(F.lit(1), F.lit(max(round(num_examples / source_df.count()), 1)))
    )
    seeded_df = source_df.withColumn("turn", replica_index).select(
        "text", F.xxhash64("text", "turn").alias("seed")
    )
    return stage(
        with_arrow_columns(
            seeded_df,
            _inject_secrets,
            f"text string, path string, spans {SPANS}",
            "text",
            "seed",
        ).drop("seed")
    )


def fill_template(template: str, rng: Random) -> str:
    """Replace each placeholder in ``template``, such as ``<a8-12>``, with random characters."""

    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(
                ALPHABETS[match[1]], k=rng.randint(int(match[2]), int(match[3]))
            )
        )

    return re.sub(r"<(\w)(\d+)-(\d+)>", expand_placeholder, template)


def _inject_secrets(texts: pa.Array, seeds: pa.Array) -> dict[str, list]:
    examples = [
        _generate_example(text.split(), Random(seed))
        for text, seed in zip(iter_strings(texts), seeds.to_pylist())
    ]
    new_texts, paths, labelled_spans = map(list, zip(*examples))
    for text, spans, matches in zip(
        new_texts, labelled_spans, pattern_spans(pa.array(new_texts), values_only=True)
    ):
        for span in matches:
            secret = text[span.start : span.end]
            is_mixed_alnum = (
                secret.isalnum() and not secret.isdigit() and not secret.isalpha()
            )
            if is_mixed_alnum and all(
                span.end <= other.start or other.end <= span.start for other in spans
            ):
                spans.append(span)
    return {"text": new_texts, "path": paths, "spans": labelled_spans}


def _generate_example(
    words: list[str], rng: Random
) -> tuple[str, str | None, list[Span]]:
    """Build one example from random prose, config and secret segments. Return its text, path and secret spans."""
    is_prose = bool(words) and rng.random() < 0.6
    text, spans = "", []
    for _ in range(rng.randint(1, 6)):
        if is_prose and rng.random() < 0.6:
            start = rng.randrange(len(words))
            text += " ".join(words[start : start + rng.randint(2, 16)])[:PASSAGE_CHARS]
        elif rng.random() < 0.55:
            text += fill_template(rng.choice(NON_SECRET_LINES), rng)
        else:
            is_distinctive = rng.random() < 0.5
            secret = fill_template(
                rng.choice(
                    DISTINCTIVE_SECRET_TEMPLATES
                    if is_distinctive
                    else GENERIC_SECRET_TEMPLATES
                ),
                rng,
            )
            line = (
                "{}"
                if is_distinctive and rng.random() < 0.5
                else rng.choice(SECRET_LINES)
            )
            prefix, suffix = fill_template(line, rng).split("{}")
            spans.append(Span(TAGGED, len(text + prefix), len(text + prefix + secret)))
            text += prefix + secret + suffix
        text += rng.choice((" ", " ", ". ", ", ", "\n")) if is_prose else "\n"
    return (
        text.rstrip(rng.choice(("", " \n"))),
        rng.choice(PROSE_FILES if is_prose else CONFIG_FILES),
        spans,
    )
