"""Synthetic annotated training data for the default tagger. All names, numbers and secrets are fake.

The tagger uses word shape rather than word identity, so pseudowords train it as well as real words.
"""

import random
import string

from tierline.llm.pii_patterns import Span
from tierline.llm.pii_tokens import CUES

# Unlabeled text, or a (label, text) pair.
_Fragment = str | tuple[str, str]


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate annotated texts with a cued name, secret or number, repeat mentions without cues, and hard negatives."""
    generator = _ExampleGenerator(seed)
    return [_assemble_example(generator.document()) for _ in range(count)]


def _assemble_example(fragments: list[_Fragment]) -> tuple[str, list[Span]]:
    text, spans = "", []
    for fragment in fragments:
        kind, fragment_text = (
            fragment if isinstance(fragment, tuple) else (None, fragment)
        )
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(fragment_text)))
        text += fragment_text
    return text, spans


class _ExampleGenerator(random.Random):
    def document(self) -> list[_Fragment]:
        generate_entity = self.choice(
            [
                self.person,
                self.person,
                self.mailbox,
                self.secret,
                self.phone,
                self.id_number,
            ]
        )
        cued_mention, repeat_mentions = generate_entity()
        passages = [
            cued_mention,
            *(
                [self.choice(repeat_mentions)]
                for _ in range(self.choice([0, 0, 1, 2, 4]))
            ),
        ]
        passages += [[self.look_alike()] for _ in range(3)]
        self.shuffle(passages)
        opening = self.choice([str.capitalize, str.capitalize, str.lower, str.upper])(
            self.prose()
        )
        fragments = [self.choice(["", *[f"{opening} "] * 5])]
        for passage in passages:
            fragments += [*passage, self.choice([" ", " ", ", ", ". ", "\n"])]
            fragments += [self.prose(), self.choice([" ", ". ", "\n"])]
        return fragments[: self.choice([None, -3])]

    def person(self) -> tuple[list[_Fragment], list[_Fragment]]:
        given_name = self.word().title()
        surname = self.word().title()
        name = self.choice(
            [
                surname,
                f"{given_name} {surname}",
                f"{given_name} {surname}",
                f"{given_name}-{surname}",
            ]
        )
        prefix = self.choice(
            [
                f"{self.cue('title').title()}{self.choice(['. ', ' '])}",
                f"{self.cue('address').title()} ",
                f"{self.cue('greeting').title()} ",
                f"{self.cased('closing')},{self.choice([' ', '\n'])}",
                f"{self.cased('role')}{self.choice([': ', ' is ', ' by '])}",
            ]
        )
        return [prefix, ("name", name)], [
            ("name", name),
            ("name", surname),
            ("name", surname),
            ("name", surname.upper()),
        ]

    def mailbox(self) -> tuple[list[_Fragment], list[_Fragment]]:
        given_name, surname = self.word(), self.word()
        local_part = self.choice(
            [
                f"{given_name}.{surname}",
                f"{given_name}_{surname}",
                surname,
                f"{surname}{self.digits(2)}",
            ]
        )
        return [("name", local_part), f"@{self.word()}.example"], [
            ("name", surname.title())
        ]

    def secret(self) -> tuple[list[_Fragment], list[_Fragment]]:
        if self.random() < 0.2:
            access_key = (
                "secret",
                "AKIA" + self.characters(string.ascii_uppercase + string.digits, 16),
            )
            return [access_key], [access_key]
        value = (
            "secret",
            self.choice(
                [
                    self.code(),
                    self.code(),
                    f"{self.code()}{self.choice('-_.')}{self.code()}",
                ]
            ),
        )
        prefix, suffix = self.choice(
            [("=", ""), (": ", ""), (' = "', '"'), (" is ", "")]
        )
        return [self.cased("secret") + prefix, value, suffix], [value]

    def phone(self) -> tuple[list[_Fragment], list[_Fragment]]:
        local_number = f"{self.digits(3)}{self.choice('- .')}{self.digits(4)}"
        if self.random() < 0.3:
            return [
                "+",
                ("phone", f"{self.digits(1)} ({self.digits(3)}) {local_number}"),
            ], [("phone", local_number)]
        area_code = self.digits(3)
        number = (
            "phone",
            self.choice(
                [
                    local_number,
                    f"{area_code}-{local_number}",
                    f"{area_code} {self.digits(7)}",
                    self.digits(10),
                ]
            ),
        )
        return [
            self.cased("phone") + self.choice([": ", " ", " number ", " at "]),
            number,
        ], [number]

    def id_number(self) -> tuple[list[_Fragment], list[_Fragment]]:
        alphanumeric_id = self.characters(string.ascii_uppercase, 2) + self.digits(
            self.choice([7, 20])
        )
        number = (
            "id_number",
            self.choice(
                ["-".join(map(self.digits, (3, 2, 4))), self.digits(9), alphanumeric_id]
            ),
        )
        return [
            self.cased("id_number")
            + self.choice([": ", " ", " number ", " no. ", " is "]),
            number,
        ], [number]

    def look_alike(self) -> str:
        """Generate a hard negative: a cue word with no entity after it, or a name, code or number that is not PII."""
        cue = self.cased(self.choice(list(CUES)))
        common = self.cue("common")
        noun = self.cue(
            self.choice(
                [
                    "address",
                    "greeting",
                    "closing",
                    "role",
                    "secret",
                    "phone",
                    "id_number",
                ]
            )
        )
        number = self.choice("- .").join(
            map(self.digits, self.choices([1, 2, 2, 3, 4, 4, 9], k=self.randint(1, 4)))
        )
        return self.choice(
            [
                f"{cue}{self.choice([' ', ' ', ', ', ': ', ' is ', '. '])}{self.choice([common, self.word()])}",
                f"{cue}{self.choice([' ', ', ', ': '])}{common.title()}",
                f"{self.choice([noun, noun.title()])}{self.choice(['. ', '.\n', '! ', ' | '])}{self.word().title()}",
                f"{cue.upper()}{self.choice(['!! ', ' | ', '. '])}{self.word().upper()}",
                " ".join(self.word().title() for _ in range(self.randint(1, 5))),
                number,
                f"{cue} {self.digits(self.randint(1, 2))}",
                f"{self.choice([common, self.word()])} {self.cue('link')} {self.choice([number, number, self.code()])}",
                f"{self.cue('greeting').title()} {common.title()}",
                self.choice(
                    [self.code(), self.word().upper(), self.word()[:2] + self.digits(1)]
                ),
                self.choice(
                    [
                        f"{common}@{self.word()}.example",
                        f"192.0.2.{self.digits(2)}",
                        "4111 1111 1111 1111",
                    ]
                ),
            ]
        )

    def prose(self) -> str:
        first, second, third = (
            self.choice([self.cue("common"), self.cue("link"), self.word()])
            for _ in range(3)
        )
        terminator = self.choice([". ", ".\n", "! ", " | ", " ", ", "])
        separator = self.choice([" ", " ", ", ", ". ", "\n"])
        next_sentence = f"{first}{terminator}{self.choice([second, self.word()]).title()}{separator}{third}"
        return self.choice(
            [first, f"{first} {second} {third}", next_sentence, next_sentence]
        )

    def cue(self, kind: str) -> str:
        return self.choice(CUES[kind].split())

    def cased(self, kind: str) -> str:
        return self.choice([str.lower, str.lower, str.title, str.title, str.upper])(
            self.cue(kind)
        )

    def word(self) -> str:
        return "".join(
            self.choice("bdfgklmnprstvz") + self.choice("aeiou")
            for _ in range(self.randint(3, 4))
        )

    def code(self) -> str:
        alphabet = self.choice(
            [string.hexdigits.lower(), string.ascii_letters + string.digits]
        )
        return (
            self.choice(string.ascii_letters)
            + self.digits(1)
            + self.characters(alphabet, self.randint(4, 30))
        )

    def digits(self, count: int) -> str:
        return self.characters(string.digits, count)

    def characters(self, alphabet: str, count: int) -> str:
        return "".join(self.choices(alphabet, k=count))
