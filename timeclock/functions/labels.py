"""Display labels for employees and dates.

Display names leave NULL parts out, while the ranking and roster names (built
with ``ranking_name``) follow SQL string concatenation: any NULL part makes the
whole name NULL.  The two kinds are kept apart on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from timeclock.functions.time import ColumnOrName, _col

# Spanish weekday names, Sunday first, as shown in reports.
WEEKDAY_NAMES = ["Domingo", "Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado"]

# Report titles: a page listing several people, and a personal page.
GROUP_TITLE = "Lista de asistencia del Personal"
PERSONAL_TITLE = "Lista de asistencia Personal"

# Sheet name used when an employee has no usable name or document.
DEFAULT_SHEET_NAME = "Empleado"

# Longest full name used as a sheet name; longer ones fall back to the document.
SHEET_NAME_MAX_CHARS = 28

# Shown on the dashboard header for a missing company name or headcount.
MISSING_VALUE = "---"


def full_name(first: ColumnOrName = "emp_firstname", last: ColumnOrName = "emp_lastname") -> Column:
    """First and last name joined by a space, NULL parts left out."""
    return F.concat_ws(" ", _col(first), _col(last))


def ranking_name(first: ColumnOrName = "emp_firstname", last: ColumnOrName = "emp_lastname") -> Column:
    """First and last name joined by a space; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def document(pin: ColumnOrName = "emp_pin") -> Column:
    """The document number as stored, or ``''`` when missing."""
    return F.coalesce(_col(pin), F.lit(""))


def picker_label(name: ColumnOrName = "full_name", doc: ColumnOrName = "document") -> Column:
    """``name  |  document`` as the employee chooser shows it."""
    return F.concat(_col(name), F.lit("  |  "), _col(doc))


def sheet_name(
    first: ColumnOrName = "emp_firstname",
    last: ColumnOrName = "emp_lastname",
    pin: ColumnOrName = "emp_pin",
) -> Column:
    """Workbook sheet name: trimmed full name, the document if the name is too
    long, and a default when the result is NULL or empty."""
    name = F.trim(full_name(first, last))
    chosen = F.when(F.char_length(name) > SHEET_NAME_MAX_CHARS, _col(pin)).otherwise(name)
    return F.coalesce(F.nullif(chosen, F.lit("")), F.lit(DEFAULT_SHEET_NAME))


def weekday_num(d: ColumnOrName = "work_date") -> Column:
    """Day of the week, Sunday 0 to Saturday 6."""
    return (F.dayofweek(_col(d)) - 1).cast("int")


def weekday_name(d: ColumnOrName = "work_date") -> Column:
    """Spanish name of the day of the week."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(_col(d)))


def is_weekend(d: ColumnOrName = "work_date") -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(_col(d)).isin(1, 7)


def page_title(kind: ColumnOrName = "title_kind", company_tag: str = "GM") -> Column:
    """Page title for a ``group`` or ``personal`` page; the group title carries
    the company tag."""
    group = f"{GROUP_TITLE} {company_tag}".rstrip()
    return F.when(_col(kind) == "group", F.lit(group)).otherwise(F.lit(PERSONAL_TITLE))


def shown_or_missing(value: Column) -> Column:
    """The value, or ``---`` when it is NULL or empty."""
    return F.coalesce(F.nullif(value, F.lit("")), F.lit(MISSING_VALUE))
