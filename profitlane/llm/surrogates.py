"""Keyed surrogates for personal data in texts.

Every detected entity is replaced by a made-up one of the same type, script and format: a
card number keeps its length and a valid check digit, an address its shape, a first name
its gender. A surrogate comes from a keyed permutation of all values of that format, so
one key gives one entity the same surrogate in every document, however its separators or
letter case vary, and two entities never get the same one. No table of entities is needed.
``surrogate_clashes`` checks both on the data.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import map_batches, stored

LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Letters that stand in for each other in surnames: vowels and consonants of a script.
SOUNDS = ["aeiouy", "bcdfghjklmnpqrstvwxz", "àáâãäåæèéêëìíîïòóôõöøùúûüœ", "çñšžł", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουωάέήίόύώ", "βγδζθκλμνξπρστφχψ"]
#: Common first names by script and gender.
FIRST_NAMES = [names.split() for names in (
    """James John Robert Michael William David Richard Thomas Daniel Paul Peter Joseph Charles Christopher Matthew Anthony Mark Donald Steven Stephen Andrew Kenneth Joshua Kevin Brian
    George Timothy Ronald Jason Edward Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick Frank Raymond Jack Dennis
    Jerry Tyler Aaron Henry Nathan Douglas Zachary Adam Kyle Walter Ethan Jeremy Harold Keith Christian Roger Noah Gerald Terry Sean Austin Carl Arthur Lawrence Dylan Jesse Bryan Billy
    Bruce Gabriel Joe Logan Albert Willie Alan Vincent Eugene Russell Philip Phillip Bobby Johnny Bradley Simon Martin Oliver Harry Liam Lucas Mason Owen Oscar Leo Max Felix Hugo
    Victor Ralph Howard Stanley Leonard Frederick Alfred Ernest Theodore Edwin Francis Graham Neil Nigel Ian Colin Trevor Stuart Geoffrey Derek Craig Glenn Marcus Isaac Elijah Caleb
    Luke Evan Connor Tom Tim Jim Bob Bill Mike Dave Steve Chris Matt Dan Ben Sam Alex Nick Tony Greg Jeff Ken Ron Don Fred Charlie Andy Hans Karl Klaus Jürgen Wolfgang Andreas Stefan
    Matthias Markus Sebastian Tobias Florian Jan Lars Sven Uwe Bernd Dieter Günter Günther Heinz Helmut Horst Manfred Werner Gerhard Friedrich Wilhelm Heinrich Ludwig Otto Rolf Ralf
    Rainer Jens Holger Thorsten Torsten Dirk Johannes Josef Franz Georg Anton Lukas Jonas Moritz Maximilian Fabian Dominik Philipp Johann Ernst Hermann Kurt Olaf Erik Nils Björn Anders
    Magnus Henrik Mikael Johan Pieter Willem Kees Joost Pierre Jean Michel Philippe François Jacques Alain Bernard André Louis Nicolas Christophe Laurent Olivier Frédéric Éric Stéphane
    Pascal Thierry Julien Antoine Guillaume Sébastien Henri Marcel René Claude Gérard Yves Gilles Emmanuel Mathieu Maxime Benoît Jérôme Étienne Luc Marc Didier Serge Carlos José Jose
    Juan Miguel Antonio Luis Pedro Manuel Francisco Javier Jesús Rafael Fernando Jorge Alberto Ángel Alejandro Diego Pablo Sergio Ramón Enrique Andrés Ricardo Roberto Eduardo Álvaro
    Raúl Rubén Iván Óscar Mario Santiago Joaquín Ignacio Guillermo Gustavo Héctor Arturo Emilio João Paulo Tiago Rui Nuno Marco Giovanni Giuseppe Francesco Luca Matteo Alessandro
    Andrea Lorenzo Davide Stefano Paolo Luigi Franco Enzo Riccardo Federico Piotr Paweł Krzysztof Andrzej Tomasz Jakub Michał Marcin Grzegorz Łukasz Wojciech Mateusz Stanisław Jerzy
    Tadeusz Zbigniew Marek Petr Pavel Tomáš Jiří Václav Milan Ivan Nikola Vladimir Dmitri Sergei Andrei Alexei Mikhail Igor Oleg Boris László István Gábor Zoltán Mehmet Mustafa Ahmet
    Ali Ahmed Mohammed Muhammad Mohamed Omar Hassan Hussein Ibrahim Yusuf Khalid Abdullah Raj Rahul Amit Sanjay Vijay Ravi Arjun Hiroshi Takashi Kenji Wei""",
    """Mary Maria Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Anna Emma Emily Lisa Nancy Betty Sandra Margaret Ashley Kimberly Donna Michelle Carol Amanda Melissa
    Deborah Stephanie Rebecca Sharon Cynthia Dorothy Kathleen Amy Shirley Angela Helen Brenda Pamela Nicole Samantha Katherine Catherine Christine Debra Rachel Carolyn Janet Virginia
    Heather Diane Julie Joyce Victoria Kelly Christina Joan Evelyn Lauren Judith Olivia Frances Martha Cheryl Megan Hannah Jacqueline Ann Anne Alice Kathryn Gloria Teresa Doris Sara
    Janice Julia Grace Judy Theresa Beverly Denise Marilyn Amber Danielle Rose Brittany Diana Abigail Natalie Jane Lori Alexis Tiffany Kayla Sophia Isabella Mia Charlotte Amelia Ava
    Ella Lily Lucy Chloe Zoe Ruby Eleanor Edith Florence Ruth Irene Louise Ellen Sally Wendy Tracy Gillian Fiona Hilary Hillary Claudia Caroline Audrey Vanessa Erin Molly Kate Katie
    Liz Sue Jenny Becky Maggie Annie Petra Ursula Monika Sabine Susanne Birgit Gabriele Heike Martina Angelika Renate Ingrid Helga Gisela Christa Karin Brigitte Elke Silke Anja Katja
    Tanja Nadine Kathrin Katrin Katharina Johanna Lena Lea Leonie Hanna Franziska Ulrike Ute Anke Kerstin Simone Greta Heidi Ilse Hildegard Gertrud Elisabeth Margarete Astrid Sigrid
    Kirsten Freya Annika Saskia Marie Sophie Claire Isabelle Nathalie Sylvie Françoise Monique Martine Valérie Véronique Sandrine Céline Aurélie Émilie Camille Chloé Léa Manon Juliette
    Hélène Élisabeth Agnès Anaïs Geneviève Thérèse Jeanne Madeleine Odile Colette Corinne Amélie Élodie María Carmen Ana Lucía Elena Laura Isabel Pilar Dolores Cristina Marta Mercedes
    Rosa Raquel Beatriz Silvia Sonia Paula Alba Inés Sofía Gabriela Daniela Valentina Camila Mariana Fernanda Alejandra Verónica Mónica Patrícia Joana Catarina Rita Giulia Chiara
    Francesca Federica Valeria Paola Giovanna Alessandra Elisa Ilaria Agnieszka Małgorzata Katarzyna Joanna Ewa Magdalena Krystyna Aleksandra Zofia Hana Jana Eva Lenka Tereza Olga
    Natasha Svetlana Tatiana Irina Ekaterina Yulia Ludmila Ágnes Katalin Ayşe Fatma Fatima Aisha Amina Leila Layla Zeynep Priya Anjali Sunita Deepika Yuki Sakura Mei""",
    """Александр Дмитрий Сергей Андрей Алексей Иван Михаил Николай Павел Владимир Евгений Виктор Юрий Олег Игорь Максим Антон Денис Роман Артём Артем Кирилл Илья Константин Анатолий Борис
    Василий Вячеслав Григорий Георгий Валерий Станислав Леонид Никита Пётр Петр Фёдор Степан Егор Тимур Руслан Вадим Виталий Геннадий Лев Семён Даниил Матвей Яков Эдуард Аркадий Тарас
    Богдан""",
    """Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Юлия Анастасия Людмила Галина Марина Валентина Надежда Виктория Дарья Алина Ксения Полина Софья София Александра
    Вера Любовь Лариса Тамара Нина Раиса Евгения Маргарита Кристина Елизавета Алёна Оксана Яна Диана Варвара Зинаида Антонина Лидия Наталия Инна Жанна Алла""",
    """Γιώργος Γεώργιος Γιάννης Ιωάννης Δημήτρης Δημήτριος Νίκος Νικόλαος Κώστας Κωνσταντίνος Παναγιώτης Βασίλης Χρήστος Αθανάσιος Μιχάλης Ευάγγελος Σπύρος Αλέξης Αλέξανδρος Αντώνης
    Ανδρέας Στέλιος Πέτρος Παύλος Θανάσης Σταύρος Ηλίας Κυριάκος""",
    """Μαρία Ελένη Αικατερίνη Κατερίνα Βασιλική Σοφία Άννα Γεωργία Ευαγγελία Αναστασία Δήμητρα Ειρήνη Παναγιώτα Κωνσταντίνα Χριστίνα Ιωάννα Αγγελική Δέσποινα Φωτεινή Παρασκευή Αλεξάνδρα
    Ζωή""")]
GENDER = {name: group for group in FIRST_NAMES for name in group}

_UPPER, _LOWER = ("".join(c for c in map(chr, [*range(0x530), *range(0x1E00, 0x2000)]) if test(c)) for test in (str.isupper, str.islower))
#: A part of a name that gets a surrogate; initials and the O of O'Neill stay.
NAME_PART = re.compile(rf"(?<!\w)[{_UPPER}][{_UPPER}{_LOWER}]+(?!\w)")
_NAME_WORD = rf"(?:[{_UPPER}]['’])?[{_UPPER}][{_UPPER}{_LOWER}]+(?:[-'’][{_UPPER}][{_UPPER}{_LOWER}]+)*+(?!\w)"
_NAME_GAP = rf" (?:(?:[{_UPPER}]\.|van|von|vom|zu|zum|zur|de|der|den|del|della|di|da|dos|du|la|le|ten|ter|bin|ibn|al|el) ){{0,3}}"
#: Forms of address before a name, unless an office follows, as in Mr President.
_TITLE = (r"(?:(?:Mr|Mrs|Ms|Miss|Mx|Dr|Prof|Professor|Sir|Madam|Herrn?|Frau|M(?=\.)|Mme|Mlle|Monsieur|Madame|Mademoiselle|Sra?|Srta|Señora?|Señorita|Senhora?|Sig|Signora?|Pan|Pani"
          r"|[Гг]-н|[Гг]-жа|[Гг]осподин|[Гг]оспожа|[Κκ]ύριος|[Κκ]υρία|κ(?=\.))\.? )+"
          r"(?!(?:Vice|President|Speaker|Chair|Commissioner|Minister|Secretary|Präsident|Président|Commissaire|Ministre|Kommissar|Presidente|Comisari|Председател|Президент|Πρόεδρ))")

_STREET = r"(?:Street|Avenue|Road|Boulevard|Lane|Drive|Court|Way|Square|St|Ave|Rd|Blvd|Ln|Dr|Ct)\b"
#: Parts of a street address that get a surrogate; the kind of street stays.
ADDRESS_PART = re.compile(rf"\d+|(?!{_STREET})[{_UPPER}][{_LOWER}]+?(?=straße|strasse|weg|platz|allee|gasse|\b)")
#: Words before a number without area code.
_CALL = r"(?i:(?:call|dial|phone|tel|telephone|telefon|fax|mobile|cell|text|ring|number)(?:\.|:| is| at| me at| us at)?:? )"
#: Words after a first name that make it a place or a thing, as in Virginia Beach.
NOT_SURNAMES = frozenset("""Airport Alabama Arizona Avenue Bay Beach Bridge California Canyon Castle Church City College Colorado County Creek Day Falls Florida
    Foundation Georgia Gulf Hall Hospital House Illinois Institute Island Islands Lake Lane Massachusetts Michigan Minnesota Museum Ohio Park Period Prize River Road School
    Square State Station Street Tennessee Texas Tower University Valley Village Virginia Washington Woods""".split())

#: What a secret is called, up to its value: ``token=``, ``"api_key": "``, ``PASSWORD = '``.
_SECRET_NAME = r"(?i:[\w.-]*?(?:password|passwd|passphrase|pwd|token|secret|(?:api|access|private|secret)[_-]?key))(?:\\?[\"'])?\s*+[=:]\s*+"
#: No entity starts inside a word, so most places of a text are passed over at once.
ENTITY = re.compile(r"(?<![\w.+-])(?:" + "|".join((
    r"(?P<email>[\w.+-]++@[\w-]+(?:\.[\w-]+)+)",
    r"(?P<secret>\b(?:AKIA|ASIA)[A-Z0-9]{16}\b)",
    rf"{_SECRET_NAME}(?:\\?[\"'])?(?P<value>(?<=\")[^\"\n]+(?=\")|(?<=')[^'\n]+(?=')|[^\s\"'&]+)",
    r"(?i:bearer) (?P<bearer>[\w.~+/-]{16,}=*)",
    r"(?P<ip6>(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])|(?=[0-9A-Fa-f:]*::)(?=[A-Fa-f:]*\d)[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,6}(?![\w:]))",
    rf"(?P<address>\d{{1,5}} (?:[{_UPPER}][{_LOWER}]+ ){{1,3}}{_STREET}|[{_UPPER}][{_LOWER}]+(?:straße|strasse|weg|platz|allee|gasse) \d{{1,4}}[a-z]?(?!\w))",
    r"(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)",
    r"(?P<ip>(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d))",
    r"(?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))",
    r"(?P<card>(?<![\d-])\d{4}(?:[ -]?\d{4}){3}(?:\d{1,3})?(?![\d-])|(?<![\d-])3[47]\d{2}[ -]?\d{6}[ -]?\d{5}(?![\d-]))",
    r"(?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\d{3}[ .-]\d{3}[ .-]\d{4})(?![\d-])|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?![\d-]))",
    rf"{_CALL}(?P<local>\d{{3}}-\d{{4}})(?![\d-])",
    r"(?P<area>0\d{2,4}[ /]\d{5,8})(?![\d-])",
    rf"{_TITLE}(?P<titled>{_NAME_WORD}(?:{_NAME_GAP}{_NAME_WORD}){{0,2}})",
    rf"(?P<name>{_NAME_WORD}(?:{_NAME_GAP}{_NAME_WORD}){{1,2}})",
)) + ")")
#: Groups of ``ENTITY`` that are found by what stands before them, and their kind.
CUED = {"value": "secret", "bearer": "secret", "titled": "name", "local": "phone", "area": "phone"}


def _permute(key: bytes, tweak: str, value: int, size: int) -> int:
    """A keyed permutation of 0 … size - 1 that leaves no value in place (if size > 1).

    Four Feistel rounds over the next even number of bits put the values in a keyed order
    (results outside the range go round again); each value is replaced by its successor.
    """
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1

    def turn(x: int, order: tuple[int, ...]) -> int:
        while True:
            left, right = x >> half, x & mask
            for step in order:
                digest = hmac.digest(key, f"{tweak}|{step}|{right if order[0] == 0 else left}".encode(), "sha256")
                mixed = int.from_bytes(digest, "little") & mask
                left, right = (right, left ^ mixed) if order[0] == 0 else (right ^ mixed, left)
            x = left << half | right
            if x < size:
                return x

    return turn((turn(value, (0, 1, 2, 3)) + 1) % size, (3, 2, 1, 0))


def _lower(c: str) -> str:
    """The letter without its case; a final sigma is a sigma."""
    return "σ" if c == "ς" else c.lower()


def _script_kind(c: str) -> tuple[int, str, str, bool]:
    """What characters share that can stand in for each other: range, category, script, having a capital."""
    return ord(c) >> 8, unicodedata.category(c), unicodedata.name(c, "").split(" ")[0], c.upper() != c and c.upper().lower() == c


@lru_cache(maxsize=10_000)
def _alphabet(c: str, alphabets: tuple[str, ...]) -> str:
    """The alphabet of a character: a given one, or else the rest of its own script."""
    c, given = _lower(c), "".join(alphabets)
    if c in given or len(c) > 1 or not c.isalnum():
        return next((letters for letters in alphabets if c in letters), "")
    start, kind = ord(c) & ~255, _script_kind(c)
    return "".join(x for x in map(chr, range(start, start + 256)) if x.isalnum() and _lower(x) == x and x not in given and _script_kind(x) == kind)


def _reshape(key: bytes, kind: str, text: str, alphabets: list[str], keep: int = 0) -> str:
    """Permute all letters and digits of ``text`` after the first ``keep``.

    Each becomes one of the same alphabet, in the same case. Those that no alphabet holds
    have the rest of their own script as theirs.
    """
    places = [(at, letters) for at, c in enumerate(text) if at >= keep and (letters := _alphabet(c, tuple(alphabets)))]
    if not places:
        return text
    value, size = 0, 1
    for at, letters in places:
        value, size = value * len(letters) + letters.index(_lower(text[at])), size * len(letters)
    shape = "".join(str(alphabets.index(letters)) if letters in alphabets else letters[0] for _, letters in places)
    value, made = _permute(key, f"{kind}|{shape}|{text[:keep]}", value, size), list(text)
    for at, letters in reversed(places):
        value, digit = divmod(value, len(letters))
        made[at] = letters[digit].upper() if text[at].isupper() else letters[digit]
    return "".join(made)


def _luhn(digits: str) -> int:
    """The check digit that follows ``digits`` in a card number."""
    return -sum(sum(divmod(int(c) * (2 - at % 2), 10)) for at, c in enumerate(reversed(digits))) % 10


def _spread(text: str, characters: str) -> str:
    """``text`` with its letters and digits replaced in turn."""
    left = iter(characters)
    return "".join(next(left) if c.isalnum() else c for c in text)


def _rename(key: bytes, part: str) -> str:
    """The surrogate of one part of a name, wherever it stands: a first name of the same gender or a made-up surname."""
    first = part.capitalize()
    if first in GENDER:
        group = GENDER[first]
        new = group[_permute(key, group[0], group.index(first), len(group))]
        return new.upper() if part.isupper() else new
    new = _reshape(key, "surname", part, SOUNDS)
    while new.capitalize() in GENDER:  # those stand for first names
        new = _reshape(key, "surname", new, SOUNDS)
    return new


def _notation(secret: str) -> int:
    """How a secret is written: in hexadecimal (small or capital letters), or otherwise."""
    return 1 if re.fullmatch("[0-9a-f]+", secret) else 2 if re.fullmatch("[0-9A-F]+", secret) else 0


def _new_secret(key: bytes, text: str) -> str:
    """A secret in the same notation. Results in another one go round again, so all secrets stay apart."""
    kept, notation, made = 4 if text[:4] in ("AKIA", "ASIA") else 0, _notation(text), text
    while True:
        if notation:
            made = _reshape(key, "hexadecimal", made.lower(), ["0123456789abcdef"])
            made = made.upper() if notation == 2 else made
        else:
            made = _reshape(key, "secret", made, [LETTERS, "0123456789"], keep=kept)
        if _notation(made) == notation:
            return made


def surrogate(key: bytes, kind: str, text: str) -> str | None:
    """The replacement of an entity; None if the text only looks like one."""
    digits = re.sub(r"\D", "", text)
    if kind == "email":
        user, _, host = text.partition("@")
        host, dot, end = host.rpartition(".")
        alphabets = [LETTERS, "0123456789", *SOUNDS[2:]]
        return f"{_reshape(key, 'user', user, alphabets)}@{_reshape(key, 'host', host, alphabets)}{dot}{end}"
    if kind == "secret":
        return _new_secret(key, text)
    if kind == "ip6":
        return _reshape(key, kind, text.lower(), ["0123456789abcdef"])
    if kind == "address":
        return ADDRESS_PART.sub(lambda part: _reshape(key, kind, part[0], ["0123456789", *SOUNDS]), text)
    if kind == "iban":
        plain = text.replace(" ", "")
        check = lambda country, rest: 98 - int("".join(str(int(c, 36)) for c in f"{rest}{country}00")) % 97
        if int(plain[2:4]) != check(plain[:2], plain[4:]):
            return None
        rest = _reshape(key, plain[:2], plain[4:], [LETTERS, "0123456789"])
        return _spread(text, f"{plain[:2]}{check(plain[:2], rest):02d}{rest}")
    if kind == "ip":
        parts = list(map(int, text.split(".")))
        if max(parts) > 255:
            return None
        return ".".join(map(str, _permute(key, kind, int.from_bytes(bytes(parts), "big"), 1 << 32).to_bytes(4, "big")))
    if kind == "card":
        if int(digits[-1]) != _luhn(digits[:-1]):  # a number of that length, but not a valid card
            return _spread(text, _reshape(key, "number", digits, ["0123456789"], keep=1))
        body = _reshape(key, kind, digits[:-1], ["0123456789"], keep=1)
        return _spread(text, f"{body}{_luhn(body)}")
    if kind in ("phone", "ssn"):
        local = digits[-10:]
        return _spread(text, digits[:-10] + _reshape(key, kind, local, ["0123456789"]))
    return NAME_PART.sub(lambda part: _rename(key, part[0]), text)


def replace_entities(key: bytes, text: str) -> tuple[str, list[tuple[str, str, str]]]:
    """The text with surrogates, and (kind, entity, surrogate) of each place in order."""
    known = lru_cache(maxsize=None)(lambda kind, entity: surrogate(key, kind, entity))
    places, people = [], set()
    match = ENTITY.search(text)
    while match:
        group = match.lastgroup
        kind, entity = CUED.get(group, group), match[group]
        named = NAME_PART.findall(entity) if kind == "name" else []
        unlikely = group == "name" and (len(named) < 2 or named[0].capitalize() not in GENDER or named[-1].capitalize() in NOT_SURNAMES)
        new = None if unlikely else known(kind, entity)
        if new is None or new == entity:  # another entity may begin at its next word
            match = ENTITY.search(text, match.start() + len(match[0].split(" ")[0]))
            continue
        places.append((match.start(group), kind, entity, new))
        people.update(map(str.lower, named))
        match = ENTITY.search(text, match.end(group))
    if people:  # who is named in full once is also meant by a part of the name
        gaps = zip([0, *[at + len(entity) for at, _, entity, _ in places]], [*[at for at, *_ in places], len(text)])
        places += [(part.start(), "name", part[0], known("name", part[0])) for begin, end in list(gaps)
                   for part in NAME_PART.finditer(text, begin, end) if part[0].lower() in people]
        places.sort()
    made, end = [], 0
    for at, _, entity, new in places:
        made += [text[end:at], new]
        end = at + len(entity)
    return "".join([*made, text[end:]]), [place[1:] for place in places]


def _scan(docs: DataFrame, key: str, columns: list[str], originals: bool) -> DataFrame:
    entity = [T.StructField("kind", T.StringType()), *([T.StructField("entity", T.StringType())] if originals else []), T.StructField("surrogate", T.StringType())]
    kind = T.ArrayType(T.StructType(entity))
    schema = T.StructType([*[docs.schema[c] for c in columns], T.StructField("text", T.StringType()), T.StructField("replaced", kind)])
    secret = hashlib.sha256(key.encode()).digest()
    names = [f.name for f in entity]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = pa.list_(pa.struct([(name, pa.string()) for name in names]))
        for batch in batches:
            texts, lists = [], []
            for text in batch.column(len(columns)).to_pylist():
                new, found = replace_entities(secret, text) if text is not None else (None, [])
                texts.append(new)
                lists.append([{"kind": kind, "entity": old, "surrogate": made} if originals else {"kind": kind, "surrogate": made} for kind, old, made in found])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(lists, arrow)], names=[*columns, "text", "replaced"])

    return map_batches(docs.select(*columns, "text"), work, schema)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``replaced``: kind and surrogate of each place.

    Finds mail and street addresses, phone, card, account and social-security numbers, IP
    addresses, access keys, tokens and passwords, and names that begin with a common first name or follow a title,
    with every other mention of a part of them in the same text. All rows and other columns stay; a missing text stays missing; a column already named
    ``replaced`` is replaced. The originals appear nowhere in the result.
    """
    return _scan(docs, key, [c for c in docs.columns if c not in ("text", "replaced")], originals=False)


def surrogate_clashes(docs: DataFrame, key: str) -> DataFrame:
    """Surrogates that stand for more than one entity of ``docs`` (kind, surrogate, entities).

    An empty result shows that the replacement kept all entities apart. Case and separators
    don't make entities distinct.
    """
    found = _scan(docs.select("text"), key, [], originals=True).select(F.explode("replaced").alias("at"))
    plain = lambda c: F.when(F.col("at.kind").isin("phone", "card", "iban"), F.regexp_replace(c, r"[^0-9A-Za-z]", "")).otherwise(F.lower(c))
    pairs = stored(found.select("at.kind", plain("at.surrogate").alias("surrogate"), plain("at.entity").alias("entity")).distinct(), "entities")
    return pairs.groupBy("kind", "surrogate").agg(F.count("*").alias("entities")).where("entities > 1")
