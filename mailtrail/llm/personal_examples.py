"""Made-up texts with their personal data marked, for a tagger to learn from.

No value belongs to anyone. Texts are composed by rule: a sentence with places for values, random filler
words before and after it, and values written in the ways people write them. Numbers, dates and names
that are not personal stand in many of them, unmarked.
"""

from __future__ import annotations

import random

KINDS = ("email", "ip", "card", "phone", "name")

#: Sentences whose places in braces take a value; a value of one of KINDS is marked, any other is not.
PERSONAL = (
    "Call me at {phone} after {time}.", "tel. {phone}", "Phone: {phone}, fax: {phone}", "Telefon {phone}, Mo bis Fr", "Mobile {phone} or {email}",
    "Mi teléfono es {phone}.", "Appelez le {phone} avant {time}", "{phone} {card}", "{card} {card} {card}", "{card} {phone}",
    "card {card} {date}", "Visa {card}, exp. {month}", "Karte {card}", "tarjeta {card}", "carte {card} {price}", "{number} {card}", "{card} {number}",
    "login from {ip} at {time}", "{ip}", "server {ip} version {version}", "write to {email} or {email}", "E-Mail: {email}", "{email}", "correo {email}",
    "{card}", "{phone}", "paid {price} with {card}", "SMS {phone}", "{phone} / {phone}",
    "My name is {name}.", "My name is {name} and I live here", "name: {name}", "Dear {name},", "Mr. {name}", "Mrs {name} said", "Dr. {name}", "Herr {name} kommt",
    "Frau {name}, geboren {date}", "Ich heiße {name}.", "Je m'appelle {name}", "Me llamo {name}.", "Name: {name}, phone: {phone}", "signed, Mr {name}",
)
PLAIN = (
    "order {order} of {date}", "ISBN {isbn}", "under the {word} Public License, version {version}", "The {word}. Of the {number} in The {word}.", "{word}. And {number} {word}. It", "version {version} of {date}", "{price} for {number} pieces", "at {time} on {date}", "page {number} of {number}",
    "{number} {number} {number} {number}", "{number}, {number}, {number}", "chapter {version}", "{number} + {number} = {number}", "Room {number}-{number}", "see @{word} and #{word}",
    "the year {year}", "{year}-{year}", "+{number} points", "+{number} % since {year}", "{word}.{word}.{word}", "id {order}", "{decimal} and {decimal}", "The name of the file", "name {word}", "Dear All,", "Dear Sir or Madam,",
    "the name is {word}", "{word}@{number}", "(c) {year} The {word}", "phone number {word}", "call {number} times", "card game with {number} players", "Dr. and Mr. {word}", "my name is not", "tel {word}", "{time} {time} {time}",
)
GIVEN = ("Ann", "Bob", "Clara", "David", "Eva", "Félix", "Greta", "Hugo", "Inés", "Jan", "Karla", "Luís", "Mary-Jane", "Noé", "Olga", "Paul")
FAMILY = ("Smith", "Müller", "García", "Dubois", "O'Brien", "Lindt", "van Dyk", "Rossi", "Ng", "Okafor", "Weiß", "Moreau")


def with_check_digit(digits: str) -> str:
    """``digits`` and the digit that makes the whole pass Luhn's test."""
    total = sum(n if i % 2 else sum(divmod(2 * n, 10)) for i, n in enumerate(map(int, reversed(digits))))
    return digits + str(-total % 10)


def _value(kind: str, rng: random.Random) -> str:
    def digits(n: int) -> str:
        return str(rng.randint(1, 9)) + "".join(rng.choices("0123456789", k=n - 1))

    def word(a: int = 2, b: int = 9) -> str:
        return "".join(rng.choices("abcdefghilmnoprstuväéñ", k=rng.randint(a, b)))

    if kind == "email":
        local, domain = f"{word()}{rng.choice(['.', '_', '-', ''])}{rng.choice([word(), digits(2)])}", f"{word()}.{rng.choice(['example', 'test', 'org'])}"
        return rng.choice(["{}@{}", "{}@{}", "{} [at] {}", "{} (at) {}"]).format(local, domain)
    if kind == "ip":
        return ".".join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == "card":
        whole = with_check_digit(digits(rng.choice([15, 15, 15, 15, 14, 12])))
        gap = rng.choice(["", "", " ", "-"])
        return gap.join(whole[i : i + 4] for i in range(0, len(whole), 4))
    if kind == "phone":
        a, b, c = digits(3), digits(3), digits(4)
        forms = f"+{digits(1)} ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"+{digits(2)} {a} {b}{c}", f"+{digits(2)}.{a}.{b}.{c}", f"0{a} {b}{c}", f"0{a}/{b}{c}", f"+{digits(2)}{a}{b}{c}"
        return rng.choice(forms)
    if kind == "name":
        return " ".join(rng.choice([[rng.choice(GIVEN)], []]) + [rng.choice(FAMILY)]) if rng.random() < 0.7 else f"{rng.choice(GIVEN)} {rng.choice('ABCDEKLMRST')}. {rng.choice(FAMILY)}"
    return {
        "word": word(), "number": digits(rng.randint(1, 6)), "order": digits(rng.randint(7, 12)), "year": str(rng.randint(1900, 2030)), "month": f"{rng.randint(1, 12):02}/{rng.randint(20, 35)}",
        "time": f"{rng.randint(0, 23)}:{rng.randint(0, 59):02}", "date": rng.choice([f"2{digits(3)}-0{digits(1)}-1{digits(1)}", f"1{digits(1)}.0{digits(1)}.2{digits(3)}", f"{digits(1)}/1{digits(1)}/{digits(2)}"]),
        "price": f"{rng.choice('$€')}{digits(3)}.{digits(2)}", "version": ".".join(digits(1) for _ in range(rng.randint(2, 3))), "isbn": f"978-{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}", "decimal": f"{digits(2)}.{digits(3)}",
    }[kind]


def labelled_texts(n: int = 1500, seed: int = 7) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """``n`` rows of (text, marked values as (start, index in KINDS, end)), the same for the same ``seed``."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        text, marks = "", []
        for part in range(3):
            if part == 1:
                pieces = rng.choice(PERSONAL if i % 2 else PLAIN).replace("}", "{").split("{")
                for k, piece in enumerate(pieces):
                    value = _value(piece, rng) if k % 2 else piece
                    if piece in KINDS and k % 2:
                        marks.append((len(text), KINDS.index(piece), len(text) + len(value)))
                    text += value
            else:
                filler = [_value("word", rng) for _ in range(rng.randint(0, 4))]
                filler = [w.capitalize() if rng.random() < 0.2 else w.upper() if rng.random() < 0.05 else w for w in filler]
                text += " ".join(["", *filler, ""]) if part else " ".join([*filler, ""])
        rows.append((text, marks))
    return rows
