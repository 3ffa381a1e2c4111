"""Synthetic labelled findings, for teams that have no training data of their own yet.

They are generated from the public formats of credentials and of similar-looking non-secrets.
Every value is drawn at random; none is a real credential.
"""

import random
import string
import uuid
from functools import partial
from typing import NamedTuple

HEX = "0123456789abcdef"
ALPHANUMERIC = string.ascii_letters + string.digits
BASE64 = ALPHANUMERIC + "+/"
URL_SAFE = ALPHANUMERIC + "_-"

# Prefix, alphabet and length of keys that are secrets regardless of context.
KEY_FORMATS = (
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("ASIA", string.ascii_uppercase + string.digits, 16),
    ("AIza", URL_SAFE, 35),
    ("ghp_", ALPHANUMERIC, 36),
    ("gho_", ALPHANUMERIC, 36),
    ("glpat-", URL_SAFE, 20),
    ("hf_", string.ascii_letters, 34),
    ("npm_", ALPHANUMERIC, 36),
    ("sk-", ALPHANUMERIC, 48),
    ("sk_live_", ALPHANUMERIC, 24),
    ("xoxb-", ALPHANUMERIC + "-", 40),
    ("eyJ", URL_SAFE, 60),
)
# Names and phrases that mark the random value after them as a secret or a non-secret.
SECRET_NAMES = """
    password passwd pwd pass passphrase secret client_secret secret_key token auth_token
    access_token api_key apikey access_key private_key key auth credential credentials
""".split()
NON_SECRET_NAMES = """
    commit revision sha1 sha256 md5 checksum digest etag id uuid request_id trace_id order serial
    file image version build class name
""".split()
SECRET_PHRASES = (
    "Authorization: Bearer ",
    "Bearer ",
    "Basic ",
    "the password is ",
    "my key is ",
)
NON_SECRET_PHRASES = (
    "commit ",
    "see https://example.com/",
    "data:image/png;base64,",
    "ticket ",
)
ASSIGNMENT_FORMATS = (
    '{} = "',
    "{}=",
    "{}: ",
    '"{}": "',
    "{} = '",
    "export {}=",
    "--{} ",
    "{} ",
)
PEM_LABELS = {
    True: ("PRIVATE KEY", "RSA PRIVATE KEY", "EC PRIVATE KEY", "OPENSSH PRIVATE KEY"),
    False: ("PUBLIC KEY", "RSA PUBLIC KEY", "CERTIFICATE"),
}
PLACEHOLDERS = """
    your_api_key_here YOUR_TOKEN_HERE <password> <your-secret> ${API_KEY} $DB_PASSWORD {{secret}}
    xxxxxxxxxxxxxxxx ************ [REDACTED] os.environ process.env.TOKEN undefined required
""".split()
SYLLABLES = [
    onset + rest
    for onset in "bcdfghlmnprstvw"
    for rest in ("a", "er", "in", "o", "ust")
]


class Finding(NamedTuple):
    """A ``value`` with the text around it, and whether it is a secret."""

    before: str
    value: str
    after: str
    is_secret: bool


def generate_example_findings(n_findings: int = 24_000, seed: int = 0) -> list[Finding]:
    """Return ``n_findings`` examples, about half of them secrets."""
    generator = _ExampleGenerator(seed)
    return [generator.finding() for _ in range(n_findings)]


class _ExampleGenerator(random.Random):
    def finding(self) -> Finding:
        make_context, make_value, is_secret = self.choice(
            (
                (self.any_lead, self.formatted_key, True),
                (self.secret_lead, self.random_value, True),
                (self.secret_lead, self.random_value, True),
                (self.secret_lead, self.password, True),
                (self.harmless_lead, self.random_value, False),
                (self.harmless_lead, self.look_alike, False),
                (self.any_lead, self.identifier, False),
                (self.secret_lead, self.placeholder, False),
            )
        )
        if self.random() < 0.06:
            make_context = partial(self.pem_lead, PEM_LABELS[is_secret])
            make_value = self.pem_body
        prefix, suffix = make_context()
        before = self.choice((self.prose() + " ", self.prose() + "\n", "")) + prefix
        after = suffix + self.choice((" " + self.prose(), "\n" + self.prose(), ""))
        return Finding(before, make_value(), after, is_secret)

    def any_lead(self) -> tuple[str, str]:
        return self.choice((self.secret_lead(), ("", "")))

    def secret_lead(self) -> tuple[str, str]:
        url = (
            f"{self.choice(('postgres', 'https', 'amqp'))}://{self.word()}:",
            f"@{self.word()}",
        )
        phrase = self.choice(SECRET_PHRASES), ""
        return self.choices((self.assignment(SECRET_NAMES), phrase, url), (6, 2, 1))[0]

    def harmless_lead(self) -> tuple[str, str]:
        phrase = self.choice(NON_SECRET_PHRASES), ""
        return self.choice((self.assignment(NON_SECRET_NAMES), phrase, ("", "")))

    def assignment(self, names: list[str]) -> tuple[str, str]:
        name = self.choice(("", "", f"{self.word()}_")) + self.choice(names)
        prefix = self.choice(ASSIGNMENT_FORMATS).format(
            self.choice((name, name.upper(), name.title()))
        )
        suffix = prefix[-1] if prefix[-1] in "\"'" else ""
        # Text extracted from markup often has leftover punctuation around its words.
        noise = (
            self.choice(string.punctuation) * self.choices(range(4), (12, 1, 1, 1))[0]
        )
        return prefix.replace(" ", f"{noise} "), suffix + noise

    def pem_lead(self, labels: tuple[str, ...]) -> tuple[str, str]:
        return f"-----BEGIN {self.choice(labels)}-----\n", "\n-----END "

    def pem_body(self) -> str:
        return "\n".join(
            self.text(BASE64, width) for width in (64, self.randint(4, 62))
        )

    def formatted_key(self) -> str:
        prefix, alphabet, length = self.choice(KEY_FORMATS)
        return prefix + self.text(alphabet, length)

    def random_value(self) -> str:
        alphabet = self.choice((HEX, HEX.upper(), ALPHANUMERIC, BASE64, URL_SAFE))
        return self.text(alphabet, self.choice((16, 20, 24, 32, 40, 44, 64)))

    def password(self) -> str:
        word_based = f"{self.word().title()}{self.randrange(10**4)}{self.choice('!#$%&*')}{self.word()}"
        return self.choice(
            (word_based, self.text(ALPHANUMERIC + "!#$%&*", self.randint(9, 18)))
        )

    def look_alike(self) -> str:
        dated = f"{self.word()}-{self.randint(1990, 2030)}-{self.randint(1, 12):02d}_{self.word()}"
        path = f"{self.word()}/v{self.randrange(9)}/{self.word()}/{self.randrange(999)}"
        numbered = f"{self.identifier()}{self.randrange(300)}{self.word().title()}"
        number = self.text(string.digits, self.randint(8, 20))
        unique_id = str(uuid.UUID(int=self.getrandbits(128)))
        return self.choice((unique_id, dated, path, numbered, number))

    def identifier(self) -> str:
        words = [self.word() for _ in range(self.randint(2, 5))]
        joined = self.choice(("", "_", "-", ".")).join(words)
        return self.choice(
            (joined, joined.upper(), words[0] + "".join(map(str.title, words[1:])))
        )

    def placeholder(self) -> str:
        return self.choice(PLACEHOLDERS)

    def prose(self) -> str:
        words = (
            self.word() + self.choice(("", "", "", "é", ",", ".")) for _ in range(8)
        )
        return self.choice((str.lower, str.lower, str.title, str.upper))(
            " ".join(words)
        )

    def word(self) -> str:
        return "".join(self.choices(SYLLABLES, k=self.randint(1, 3)))

    def text(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))
