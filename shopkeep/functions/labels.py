"""Display labels: the column headings the shop's own reports show.

Reports compute with snake_case names; labels are applied last, since some
headings hold spaces, brackets or a dot, which Spark resolves only when quoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Headings of the shop's cardholder query, by report column.
CARDHOLDER_LABELS = {
    "user_id": "User ID",
    "name": "Name",
    "bank_card_number": "Bank Card Number",
    "emitter": "Bank Card Emitter",
    "expiration_date": "Bank Card Expiration Date",
}

# Headings of the shop's second view (products of a section), by report column:
# product, price in roubles, section.
SECTION_VIEW_LABELS = {"product": "Товар", "price": "Цена (руб.)", "section": "Раздел"}


def labelled(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Rename report columns to display labels, keeping column order; others stay as they are."""
    return df.select(*[F.col(f"`{c}`").alias(labels.get(c, c)) for c in df.columns])


def label_column(label: str) -> F.Column:
    """Refer to a labelled column, quoting it so dots and spaces are taken literally."""
    return F.col("`" + label.replace("`", "``") + "`")
