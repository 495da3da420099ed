"""Who an extracted address belongs to: addresses matched with the author lists of their articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtrail.functions.emails import find_emails
from mailtrail.functions.keys import normalize_key
from mailtrail.functions.names import fold, name_forms, name_words
from mailtrail.operators.joins import left_join_spread
from mailtrail.operators.sheet import sheet_keys


def article_addresses(contacts: DataFrame) -> DataFrame:
    """key, address: each lower-cased address once per article."""
    return contacts.select("key", F.lower("email").alias("address")).distinct()


def written_names(article_authors: DataFrame) -> DataFrame:
    """key, form, fit, tied, position, author_id: per article, what each possible local part says about its author.

    An author gives every form in which the name may stand in an address. Of the authors that share a
    form, those with the greatest fit count: ``tied`` is their number, and the one with the smallest
    position, then the smallest author_id, is named. So a local part is looked up by an equi-join
    instead of being compared with every author of the article.
    """
    authors = article_authors.select("author_id", "doi", "position", "given", "family").distinct()
    words = authors.select(
        F.col("doi").alias("key"), "position", "author_id", name_words(F.col("given")).alias("_g"), name_words(F.col("family")).alias("_f")
    )
    forms = words.select("key", "position", "author_id", F.inline(name_forms(F.col("_g"), F.col("_f"))))
    per_fit = forms.groupBy("key", "form", "fit").agg(
        F.count(F.lit(1)).alias("tied"), F.min(F.struct("position", "author_id")).alias("first")
    )
    best = per_fit.groupBy("key", "form").agg(F.max(F.struct("fit", "tied", "first")).alias("b"))
    return best.select("key", "form", "b.fit", "b.tied", "b.first.position", "b.first.author_id")


def match_authors(addresses: DataFrame, article_authors: DataFrame) -> DataFrame:
    """``addresses`` (key, address) with author_id, position, fit and tied.

    fit says how closely the local part resembles the author's name (3: given and family name, 2: an
    initial and the family name, 1: one name alone, 0: nobody's, so most likely a shared address).
    Case, accents, digits and punctuation don't matter.
    """
    local = fold(F.substring_index("address", "@", 1))
    joined = addresses.withColumn("form", local).join(written_names(article_authors), ["key", "form"], "left")
    return joined.select(
        "key",
        "address",
        "author_id",
        "position",
        F.coalesce("fit", F.lit(0)).alias("fit"),
        F.coalesce("tied", F.lit(0)).cast("long").alias("tied"),
    )


def contact_directory(contacts: DataFrame, doi_list: DataFrame, article_authors: DataFrame) -> DataFrame:
    """One row per address: address, n_keys, newest_key, newest_year, author_id, given, family.

    The newest article is that of the sheet line with the greatest year (lines without a year last, then
    the smaller entry_id). The person is the author with the greatest fit over all articles of the
    address, ties by smaller author_id; the names are given as the author list has them.
    """
    lines = contacts.select("entry_id", "key", F.lower("email").alias("address")).distinct()
    dated = lines.join(doi_list.select("entry_id", "year"), "entry_id")
    newest = F.struct(F.col("year").isNotNull(), "year", -F.col("entry_id"), "key")
    per_address = dated.groupBy("address").agg(F.count_distinct("key").alias("n_keys"), F.max(newest).alias("_n"))

    matched = match_authors(article_addresses(contacts), article_authors).where("author_id is not null")
    best = matched.groupBy("address").agg(F.max(F.struct("fit", (-F.col("author_id")).alias("a"))).alias("_b"))
    people = best.select("address", (-F.col("_b.a")).alias("author_id"))
    names = article_authors.select("author_id", "given", "family").distinct()
    named = people.join(names, "author_id")
    return per_address.join(named, "address", "left").select(
        "address", "n_keys", F.col("_n.key").alias("newest_key"), F.col("_n.year").alias("newest_year"), "author_id", "given", "family"
    )


def outdated_addresses(contacts: DataFrame, doi_list: DataFrame, article_authors: DataFrame) -> DataFrame:
    """name, address, last_year, newest_address, newest_year: addresses that their owner has probably given up.

    Authors with equal folded names are taken for one person (given names of one letter and missing names
    say too little and don't count). An address is outdated when a later article, by the years of the
    sheet, links the same person with another one. The newest address is found by a grouped maximum,
    so a name that very many articles share needs no pairwise comparison.
    """
    years = sheet_keys(doi_list).join(doi_list.select("entry_id", "year"), "entry_id")
    key_year = years.where("key is not null and year is not null").groupBy("key").agg(F.max("year").alias("year"))
    matched = match_authors(article_addresses(contacts), article_authors).where("author_id is not null")
    people = article_authors.select("author_id", fold(F.col("given")).alias("_g"), fold(F.col("family")).alias("_f")).distinct()
    people = people.where((F.length("_g") > 1) & (F.length("_f") > 0))
    linked = matched.join(people, "author_id").join(key_year, "key")
    used = linked.groupBy(F.concat_ws(" ", "_g", "_f").alias("name"), "address").agg(F.max("year").alias("last_year"))
    # The smallest address of the greatest year: a minimum over (-year, address).
    newest = used.groupBy("name").agg(F.min(F.struct((-F.col("last_year")).alias("y"), "address")).alias("_n"))
    both = used.join(newest, "name").where(F.col("last_year") < -F.col("_n.y"))
    return both.select("name", "address", "last_year", F.col("_n.address").alias("newest_address"), (-F.col("_n.y")).alias("newest_year"))


def complete_contacts(document_rows: DataFrame, recovered: DataFrame, landing_rows: DataFrame) -> DataFrame:
    """key, address, source: every address of every article once, from the first source that has it.

    'document': the plain pattern's matches; 'recovered': written or broken addresses of the same documents;
    'landing': contacts of publisher pages whose whole text is one address. All inputs have key and email.
    """
    whole = landing_rows.where(F.get(find_emails(F.col("email")), F.lit(0)) == F.col("email"))
    sources = ("document", document_rows), ("recovered", recovered), ("landing", whole)
    rows = [r.select("key", F.lower("email").alias("address"), F.lit(i).alias("n")) for i, (_, r) in enumerate(sources)]
    first = rows[0].unionByName(rows[1]).unionByName(rows[2]).groupBy("key", "address").agg(F.min("n").alias("n"))
    return first.select("key", "address", F.get(F.array(*[F.lit(name) for name, _ in sources]), F.col("n")).alias("source"))


def contact_sheet(doi_list: DataFrame, complete: DataFrame, article_authors: DataFrame) -> DataFrame:
    """entry_id, key, title, address, author_id, given, family, n_addresses: per sheet line, whom to write to.

    Of all addresses of the article, the one that fits an author best is taken, ties by the author's place
    in the list, then by address. Lines without a contact stay.
    """
    matched = match_authors(complete.select("key", "address"), article_authors)
    # The best is a minimum: fits count down, and addresses without an author come last.
    order = F.struct((-F.col("fit")).alias("f"), F.coalesce("position", F.lit(0)).alias("p"), "address", "author_id")
    best = matched.groupBy("key").agg(F.min(order).alias("b"), F.count(F.lit(1)).alias("n_addresses"))
    chosen = best.select(F.col("key").alias("_known"), "b.address", "b.author_id", "n_addresses")
    names = article_authors.select("author_id", "given", "family").distinct()
    named = chosen.join(names, "author_id", "left")
    lines = doi_list.select("entry_id", normalize_key(F.col("doi")).alias("key"), "title")
    return left_join_spread(lines, named, "key", "_known", "entry_id").select(
        "entry_id", "key", "title", "address", "author_id", "given", "family", F.coalesce("n_addresses", F.lit(0)).cast("long").alias("n_addresses")
    )


def delivery_changes(earlier: DataFrame, latest: DataFrame) -> DataFrame:
    """key, address, change: contacts that came since an earlier delivery ('added') or no longer hold ('removed')."""
    sides = article_addresses(earlier).withColumn("n", F.lit(-1)).unionByName(article_addresses(latest).withColumn("n", F.lit(1)))
    changed = sides.groupBy("key", "address").agg(F.sum("n").alias("n")).where("n != 0")
    return changed.select("key", "address", F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"))
