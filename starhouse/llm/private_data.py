"""Replace personal data and secrets in documents by surrogates of the same kind and shape.

E-mail and IP addresses, phone and card numbers and hexadecimal secrets are replaced by a keyed
permutation of all strings of their shape (a Feistel network over their letters or digits).  A permutation
gives equal entities equal surrogates in every document and different ones different surrogates, with no table
of entities.  People are replaced word by word: first names are permuted among those of their script and gender,
initials among letters, and surnames among all spellings with vowels and consonants at the same places.  So a surname
alone, behind a title or behind a first name always gets the same surrogate.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache
from hashlib import blake2b
from ipaddress import IPv4Address

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import bound_batches
from .words import text_in

#: First names by script and gender.  Names that mostly stand for something else (May, Will, Ruby, Paris) are left out.
FIRST_NAMES = {
    ("latin", "f"): """
        Abigail Ada Adele Adriana Agata Agnes Agnieszka Aisha Alba Alejandra Aleksandra Alessandra Alessia Alexandra Alexis Alice Alicia Alina
        Alison Allison Amalia Amanda Amelia Amelie Amina Amy Ana Anastasia Andrea Angela Angelica Angelika Anita Anja Anke Ann Anna Anne Annette
        Annika Antonia Anya Ashley Astrid Audrey Aurelie Ayse Barbara Beata Beatrice Beatriz Beth Betty Birgit Blanca Brenda Bridget Brigitte
        Brittany Camila Camilla Camille Carla Carmen Carol Caroline Catalina Catherine Cecilia Celine Charlotte Chiara Chloe Christina Christine
        Cindy Claire Clara Claudia Colette Concepcion Consuelo Cristina Cynthia Dagmar Daniela Danielle Debbie Deborah Denise Diana Diane Dolores
        Donna Dora Doris Dorota Dorothy Edith Eileen Elaine Eleanor Elena Eliza Elizabeth Ella Ellen Elsa Elena Emilia Emily Emma Erika Esther
        Eva Evelyn Ewa Fatima Federica Fernanda Fiona Florence Frances Francesca Francoise Françoise Franziska Frida Gabriela Gabriele Gabriella
        Genevieve Gertrud Gisela Giulia Gloria Grace Greta Gudrun Guadalupe Hanna Hannah Heather Heidi Heike Helen Helena Helene Helga Hélène
        Hilda Ilse Imogen Ines Inés Inge Ingrid Irene Irina Isabel Isabella Isabelle Jacqueline Jana Jane Janet Janice Jasmine Jennifer
        Jenny Jessica Joan Joana Joanna Johanna Josefina Josephine Joyce Juana Judith Judy Julia Juliana Julie Juliette Justyna Karen Karin
        Katarina Katarzyna Kate Katharina Katherine Kathleen Kathryn Katja Katrin Kelly Kerstin Kimberly Kirsten Kristen Kristina Lara Larissa
        Laura Lauren Lea Leila Lena Leonie Leticia Lidia Lina Linda Lisa Liv Lorena Louise Lucia Lucía Lucie Lucy Luisa Lydia Madeleine Magdalena
        Maja Malgorzata Małgorzata Manuela Marcela Margaret Margarita Margot Maria María Mariana Marianne Marie Marina Marion Marisol Marlene
        Marta Martha Martina Martine Mary Mathilde Megan Melanie Melissa Mercedes Mia Michelle Mila Miriam Monica Mónica Monika Monique Nadia
        Nadine Nancy Natalia Natalie Natasha Nathalie Nicole Nina Noemi Nora Olga Olivia Pamela Patricia Paula Pauline Petra Pilar Priya Rachel
        Ramona Raquel Rebecca Regina Renata Renate Rita Roberta Rocio Rosa Rosalie Rosario Rosemary Ruth Sabine Sabrina Samantha Sandra Sara Sarah
        Sharon Sheila Shirley Silvia Simone Sofia Sofía Sonia Sonja Sophia Sophie Stefanie Stella Stephanie Susan Susana Susanne Suzanne Svetlana
        Sylvia Sylvie Tamara Tanja Tania Tatiana Teresa Theresa Therese Tina Tracy Ursula Ulrike Valentina Valeria Valerie Vanessa Vera Veronica
        Veronika Véronique Victoria Virginie Viviane Wendy Xenia Yasmin Yolanda Yvonne Zoe Zofia""".split(),
    ("latin", "m"): """
        Aaron Abdul Adam Adrian Adrien Ahmed Alain Alan Albert Alberto Alejandro Aleksander Alessandro Alexander Alexandre Alexei Alfred Alfredo Ali
        Allen Alvaro Amit Anders Andre André Andreas Andres Andrés Andrew Andrzej Angelo Anthony Antoine Anton Antonio Armando Arnold Arthur Arturo
        Axel Barry Bastian Ben Benedikt Benjamin Benoit Bernard Bernd Bernhard Bill Björn Bob Boris Brandon Brian Bruce Bruno Bryan Carl Carlo
        Carlos Cesar César Charles Chris Christoph Christophe Christopher Claude Claudio Clemens Colin Connor Craig Cristian Curtis Damien Daniel
        Daniele Dario Darren Dave David Davide Denis Dennis Derek Didier Diego Dieter Dietmar Dimitri Dirk Dmitri Dominik Dominique Donald Douglas
        Duncan Dylan Edgar Edmund Eduardo Edward Edwin Elias Emil Emilio Emmanuel Enrico Enrique Eric Erich Erik Ernesto Ernst Esteban Ethan
        Etienne Étienne Eugene Evan Fabian Fabien Fabio Federico Felipe Felix Ferdinand Fernando Filip Florian Francesco Francis Francisco Franck
        François Francois Frank Franz Fred Frederic Frédéric Frederick Friedrich Fritz Gabriel Gary Gaston Geoffrey Georg George Georges Gerald
        Gerard Gérard Gerhard Gianluca Gilbert Gilles Giorgio Giovanni Giuseppe Glenn Gonzalo Gordon Graham Greg Gregor Gregory Guido Guillaume
        Guillermo Gunter Günter Gustav Gustavo Hans Harald Harold Harry Hassan Hector Héctor Heiko Heinrich Heinz Helmut Henri Henrik Henry Herbert
        Hermann Horst Howard Hubert Hugo Ian Ibrahim Ignacio Igor Isaac Ivan Iván Jack Jacob Jacques Jakob Jakub James Jamie Jan Jason Javier Jean
        Jeff Jeffrey Jens Jeremy Jerome Jérôme Jerry Jesus Jesús Jim Jimmy Joachim Joao João Joaquin Joe Joel Johan Johannes John Johnny Jon
        Jonas Jonathan Jorge Jose José Josef Joseph Joshua Juan Jules Julian Julien Julio Jürgen Justin Kai Karl Keith Kenneth Kevin Klaus Konrad
        Krzysztof Kurt Kyle Lars Larry Laurent Lawrence Leo Leon Leonard Leonardo Leonid Leopold Lorenzo Louis Luc Luca Lucas Luciano Ludwig Luigi
        Luis Lukas Łukasz Malcolm Manfred Manuel Marc Marcel Marcelo Marcin Marco Marcos Marcus Marek Mario Mark Markus Martin Marvin Mateo Mathieu
        Mats Matteo Matthew Matthias Matthieu Maurice Mauricio Max Maxime Maximilian Michael Michał Michel Miguel Mike Mikhail Mohamed Mohammed
        Moritz Muhammad Nathan Neil Nicholas Nick Nicolas Nicolás Niels Nigel Nikolai Nils Norbert Norman Olaf Oleg Oliver Olivier Omar Oscar
        Óscar Oskar Otto Pablo Paolo Pascal Patrice Patrick Paul Paulo Pavel Pawel Paweł Pedro Per Peter Phil Philip Philipp Philippe Phillip
        Pierre Pietro Piotr Rafael Raj Rajesh Ralf Ralph Ramon Ramón Raphael Raul Raúl Ray Raymond Reinhard Rémi Rene René Ricardo Richard Robert
        Roberto Rodrigo Roger Roland Rolf Roman Ronald Ross Roy Ruben Rubén Rudolf Rupert Russell Ryan Salvador Sam Samuel Sanjay Scott Sean
        Sebastian Sébastien Sergei Sergio Seth Simon Stanislav Stefan Stefano Stephan Stephane Stéphane Stephen Steve Steven Stuart Sven Ted
        Theo Theodor Theodore Thierry Thomas Thorsten Tim Timothy Tobias Todd Tom Tomas Tomás Tomasz Tommy Tony Torsten Travis Trevor Tyler Udo
        Ulrich Uwe Valentin Vicente Victor Víctor Viktor Vincent Vincenzo Vladimir Volker Walter Warren Werner Wilhelm William Wolfgang Xavier
        Yann Yannick Yves Yusuf Zachary""".split(),
    ("cyrillic", "f"): """
        Александра Алёна Алина Алиса Алла Анастасия Ангелина Анна Антонина Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Диана
        Ева Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Клавдия Кристина Ксения Лариса Лидия Людмила Маргарита
        Марина Мария Надежда Наталия Наталья Нина Оксана Олеся Ольга Полина Раиса Светлана София Софья Таисия Тамара Татьяна Ульяна Юлия Яна""".split(),
    ("cyrillic", "m"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Артур Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир Владислав
        Всеволод Вячеслав Геннадий Георгий Глеб Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Лев Леонид Максим
        Марк Матвей Михаил Никита Николай Олег Павел Пётр Петр Роман Ростислав Руслан Семён Сергей Станислав Степан Тимофей Тимур Фёдор Филипп
        Эдуард Юрий Яков Ярослав""".split(),
}
TITLES = """Mr Mrs Ms Miss Mister Dr Prof Professor Sir Herr Herrn Frau Monsieur Madame Mme Mlle Mademoiselle Señor Señora Señorita Sra Signor Signora
    господин госпожа""".split()
#: Capitalized in headings, at the start of sentences or as names of days, but no surnames.
NO_SURNAMES = frozenset("""
    the and or but for with from into that this these those is are was were be has have had he she it they we you his her its their at by in of on to
    as if not no who what when where why how will would can could should must not does did do said says then there here also after before
    monday tuesday wednesday thursday friday saturday sunday january february april june july september october november december
    der die das den dem des ein eine einen und oder aber ist sind war hat hatte er sie es wir ihr im am zu mit von für auf nicht auch als wie""".split())

#: Beginnings of surnames in two words, such as Le Goff.
PARTICLES = frozenset("Al Da De Del Della Den Der Di Du El La Le Mac Mc Saint San St Van Von".split())

CAPITALS = "".join(c for c in map(chr, [*range(0x41, 0x180), *range(0x400, 0x430)]) if c.isupper())
#: Letters that stand in for each other in surnames; others stay.
LETTERS = ["aeiouy", "bcdfghjklmnpqrstvwxz", "àáâãäåæèéêëìíîïòóôõöøùúûüýāăąēėęěīőœūůű", "çñćčďđğķļľłńņňřśşšţťźżž",
           "аеёиоуыэюя", "іїє", "бвгджзйклмнпрстфхцчшщ"]
LETTERS_WITH = {c: letters for letters in LETTERS for c in letters}

#: A capitalized word of two letters or more, without a possessive s.
WORD = re.compile(rf"\b[{CAPITALS}](?:['’][{CAPITALS}])?[^\W\d_]+(?:[-'’](?!s\b)[^\W\d_]+)*")
#: What stands between the names of a person: a space, and perhaps initials.
BETWEEN = re.compile(rf" (?:[{CAPITALS}](?:\. ?| ))*")
BEHIND_TITLE = re.compile(r"\.? ")
TITLE_AND_INITIALS = re.compile(rf"\.?{BETWEEN.pattern}")
EMAIL = re.compile(r"[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
SECRET = re.compile(r"(?<![0-9A-Za-z])(?=[A-Fa-f]*\d)(?=\d*[A-Fa-f])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])")
PHONE = re.compile(r"(?<![\d+])\+\d{1,3}[ .-]?\(\d{1,4}\)[ .-]?\d{3,4}[ .-]?\d{4}(?!\d)|(?<![\d+])\+\d{1,3}(?:[ .-]\d{2,4}){2,4}(?![\d.-]*\d)|"
                   r"(?<![\d+])\+\d{8,15}(?!\d)|(?<!\d)(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)")
IP = re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)")
CARD = re.compile(r"(?<![\d.])(?:\d{4}[ -]){3}\d{1,7}(?!\d)|(?<![\d.])\d{13,19}(?!\d)")

class Names:
    """First names with their surrogates' order left open, and titles; finds people in texts."""

    def __init__(self, first_names: Mapping[object, list[str]] = FIRST_NAMES, titles: list[str] = TITLES):
        self.pools, seen = [], set()
        for names in first_names.values():
            self.pools.append(sorted(set(names) - seen))
            seen |= set(names)
        if any(len(pool) == 1 for pool in self.pools):
            raise ValueError("a kind of first names needs two names at least, to replace one by another")
        self.first = seen | {n.upper() for n in seen}
        self.titles = frozenset(titles)
        self.title = re.compile(rf"\b(?:{'|'.join(map(re.escape, titles))})\b") if titles else re.compile(r"(?!)")

    def is_first(self, word: str) -> bool:
        return word in self.first or "-" in word and all(part in self.first for part in word.split("-"))


class Surrogates:
    """Surrogates under one secret key."""

    def __init__(self, key: str, names: Names | None = None):
        self.key = blake2b(key.encode(), digest_size=32).digest()
        self.first: dict[str, str] = {}
        initials = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", [c for c in CAPITALS if "Z" < c < "Ѐ"], [c for c in CAPITALS if c >= "Ѐ"]]
        for pool in [*(names or Names()).pools, *initials]:
            order = sorted(pool, key=lambda n: self.number("first", n))
            for old, new in zip(order, [*order[1:], *order[:1]]):
                self.first |= {old.upper(): new.upper(), old: new}
        self.surname = lru_cache(100_000)(self.surname)

    def number(self, *parts: object) -> int:
        return int.from_bytes(blake2b(repr(parts).encode(), key=self.key, digest_size=16).digest(), "big")

    def permuted(self, text: str, alphabet: str, kind: str) -> str:
        """Another string of the same length over ``alphabet``, different for different texts."""
        if len(text) == 1:
            return alphabet[(alphabet.index(text) + self.number(kind, 1)) % len(alphabet)]
        base, half = len(alphabet), len(text) // 2
        a, b = text[:half], text[half:]
        value = lambda s: sum(alphabet.index(c) * base ** i for i, c in enumerate(s))
        spell = lambda v, n: "".join(alphabet[v // base ** i % base] for i in range(n))
        for turn in range(8):
            a, b = b, spell((value(a) + self.number(kind, turn, len(text), b)) % base ** len(a), len(a))
        return a + b

    def reshaped(self, text: str, alphabet: str, kind: str) -> str:
        """``text`` with its characters of ``alphabet`` permuted and all others in place."""
        new = iter(self.permuted("".join(c for c in text if c in alphabet), alphabet, kind)) if any(c in alphabet for c in text) else iter(())
        return "".join(next(new) if c in alphabet else c for c in text)

    def of(self, kind: str, text: str) -> str:
        return getattr(self, kind)(text)

    def secret(self, text: str) -> str:
        upper = text.isupper()
        new = self.permuted(text.lower(), "0123456789abcdef", "secret")
        return new.upper() if upper else new

    def phone(self, text: str) -> str:
        country = re.match(r"\+\d{1,3}(?=[ .(-])", text)
        kept = country[0] if country else ""
        return kept + self.reshaped(text[len(kept):], "0123456789", "phone" + kept)

    def card(self, text: str) -> str:
        """Keeps the relation of the last digit to the others, so a valid number stays valid."""
        digits = "".join(c for c in text if c.isdigit())
        new = self.permuted(digits[:-1], "0123456789", "card")
        new += str((int(digits[-1]) - luhn(digits[:-1]) + luhn(new)) % 10)
        given = iter(new)
        return "".join(next(given) if c.isdigit() else c for c in text)

    def ip(self, text: str) -> str:
        return str(IPv4Address(int(self.permuted(f"{int(IPv4Address(text)):08x}", "0123456789abcdef", "ip"), 16)))

    def email(self, text: str) -> str:
        """Letters and digits of the name and host change, except in top-level and reserved example domains."""
        name, _, domain = text.lower().partition("@")
        host, dot, kept = re.fullmatch(r"(.*?)(\.?)((?:example\.)?[^.]+)", domain).groups()
        letters = "".join(c for c in name if "a" <= c <= "z")
        if any(c.isalpha() and not "a" <= c <= "z" for c in name):  # letters beyond a-z: a new name of fixed length
            name = self.permuted(f"{self.number('name', name):026x}"[-20:].translate(str.maketrans("0123456789", "ghijklmnop")), "abcdefghijklmnop", "email")
        else:
            name = self.reshaped(self.reshaped(name, "0123456789", "email" + letters), "abcdefghijklmnopqrstuvwxyz", "email")
        host = self.reshaped(self.reshaped(host, "0123456789", "host"), "abcdefghijklmnopqrstuvwxyz", "host")
        new = f"{name}@{host}{dot}{kept}"
        return new.upper() if text.isupper() else new

    def person(self, text: str) -> str:
        """``text`` is 'first names and initials|surname'; either can be empty."""
        first, last = text.split("|")
        return re.sub(r"[^\W\d_]+(?:['’][^\W\d_]+)*", lambda m: self.first.get(m[0], m[0]), first) + self.surname(last)

    def surname(self, text: str) -> str:
        """Another spelling with letters of the same kinds at the same places, different for different surnames.

        The spellings are numbered by a keyed permutation, and each is replaced by the next one, so none stays as it is.
        """
        places = [(i, LETTERS_WITH[c.lower()]) for i, c in enumerate(text) if c.lower() in LETTERS_WITH]
        halves, values, sizes = (places[::2], places[1::2]), [0, 0], [1, 1]
        for h, half in enumerate(halves):
            for i, letters in half:
                values[h] += letters.index(text[i].lower()) * sizes[h]
                sizes[h] *= len(letters)
        shape = "".join(letters[0] for _, letters in places)
        for turn in range(8):
            h = turn % 2
            values[h] = (values[h] + self.number("surname", turn, shape, values[1 - h])) % sizes[h]
        following = (values[0] + sizes[0] * values[1] + 1) % (sizes[0] * sizes[1])
        values = [following % sizes[0], following // sizes[0]]
        for turn in reversed(range(8)):
            h = turn % 2
            values[h] = (values[h] - self.number("surname", turn, shape, values[1 - h])) % sizes[h]
        new = list(text)
        for h, half in enumerate(halves):
            for i, letters in half:
                values[h], at = divmod(values[h], len(letters))
                new[i] = letters[at].upper() if text[i].isupper() else letters[at]
        return "".join(new)


def luhn(digits: str) -> int:
    """The check digit of a card number without its last digit."""
    doubled = (int(d) * 2 if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def people_in(text: str, names: Names) -> Iterator[tuple[int, int, str]]:
    """Start and end of each mention of a person, and 'first names and initials|surname'.

    A person is found behind a title or with a known first name; then each of the names counts wherever it stands in the text.
    """
    if not names.title.search(text) and not any(map(names.is_first, set(WORD.findall(text)))):
        return
    words = sorted({m.span() for m in WORD.finditer(text)} | {m.span() for m in names.title.finditer(text)})
    spelled = [text[a:b] for a, b in words]
    follows = lambda i, gap: i + 1 < len(words) and gap.fullmatch(text, words[i][1], words[i + 1][0])
    common = lambda i: spelled[i].lower() in NO_SURNAMES or spelled[i] in names.titles
    found, first_names, surnames, free, i = [], set(), set(), [], 0
    while i < len(words):
        begin = i
        while spelled[i] in names.titles and (follows(i, BEHIND_TITLE) or follows(i, TITLE_AND_INITIALS)):
            i += 1
        last = i
        while ((names.is_first(spelled[last]) or spelled[last] in PARTICLES and last + i > 2 * begin) and follows(last, BETWEEN)
               and not common(last + 1)):
            last += 1
        if last > i or i > begin and spelled[i] not in names.titles:
            start = BEHIND_TITLE.match(text, words[i - 1][1]).end() if i > begin else words[i][0]
            found.append((start, words[last][1], f"{text[start:words[last][0]]}|{spelled[last]}"))
            first_names.update(n.lower() for n in spelled[i:last] if names.is_first(n))
            surnames |= {spelled[last].lower()} - NO_SURNAMES
        else:
            last = i
            free.append(i)
        i = last + 1
    yield from found
    for i in free if found else ():
        if spelled[i].lower() in surnames:
            yield *words[i], f"|{spelled[i]}"
        elif spelled[i].lower() in first_names:
            yield *words[i], f"{spelled[i]}|"


def entities_in(text: str, names: Names) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and text of all entities, without overlaps: the first of them wins, then the longer."""
    found = []
    if "@" in text:
        found += [(*m.span(), "email", m[0]) for m in EMAIL.finditer(text)]
    if re.search(r"\d", text):
        for kind, pattern in (("secret", SECRET), ("phone", PHONE), ("ip", IP), ("card", CARD)):
            found += [(*m.span(), kind, m[0]) for m in pattern.finditer(text)]
    found += [(start, end, "person", name) for start, end, name in people_in(text, names)]
    kept, done = [], 0
    for entity in sorted(found, key=lambda e: (e[0], -e[1])):
        if entity[0] >= done:
            kept.append(entity)
            done = entity[1]
    return kept


def replace_private_data(docs: DataFrame, key: str, text: str = "text", first_names: Mapping[object, list[str]] = FIRST_NAMES,
                         titles: list[str] = TITLES) -> DataFrame:
    """Replace all private data in column ``text`` of ``docs`` by surrogates under the secret ``key``.

    Returns ``row`` (a struct of all columns as they were), ``text`` with surrogates, and ``entities`` (kind, and start
    and end of the surrogate in the new text, in characters).  Texts without private data, null and empty ones stay
    as they are.  People are found by ``titles`` and by ``first_names``, lists by kind; a first name gets another of its kind.
    """
    bound_batches(docs.sparkSession)
    source = docs.select(F.struct("*").alias("row"), F.col(text).cast("string").alias("text"),
                         F.array().cast("array<struct<kind:string,start:int,end:int>>").alias("entities"))
    known = Names(first_names, titles)
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def replaced(whole: str, surrogates: Surrogates) -> tuple[str, list[dict]]:
        pieces, marks, done, length = [], [], 0, 0
        for start, end, kind, entity in entities_in(whole, known):
            surrogate = surrogates.of(kind, entity)
            pieces += [whole[done:start], surrogate]
            length += start - done
            marks.append({"kind": kind, "start": length, "end": length + len(surrogate)})
            length, done = length + len(surrogate), end
        return ("".join([*pieces, whole[done:]]) if marks else whole), marks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key, known)
        for batch in batches:
            done = [replaced(t, surrogates) if t else (t, []) for t in text_in(batch, text).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array([t for t, _ in done], pa.string()),
                                              pa.array([m for _, m in done], kinds)], names=["row", "text", "entities"])

    return source.select("row").mapInArrow(run, source.schema)
