"""Split HTML and Markdown pages into sections and extract their links."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchloom.functions.columns import coalesce_to_empty_array

# Strip comments, scripts and styles first so that their contents are not parsed as markup.
_COMMENT_SCRIPT_OR_STYLE = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)"
)
_BOILERPLATE = r"(?:head|nav|footer)(?=[\s/>])"
_BODY = r"<body[\s/>]"
_TAG = r"<[/!?]?[A-Za-z][^>]*+>"
_HTML_HEADING = r"(?is)\A<h[1-6](?=[\s/>])[^>]*+>(.*?)(?:</h[1-6]\s*>|\z)"

_LINE = r"[^\n]*+\n?"
_FENCE = r"[ \t]*+```"
_FENCED_BLOCK = rf"{_FENCE}{_LINE}(?:(?!{_FENCE})[^\n]*+\n)*+{_LINE}"
_HEADING_PREFIX = "#{1,6} "
_MARKDOWN_SECTION = rf"(?:{_HEADING_PREFIX}{_LINE})?+(?:{_FENCED_BLOCK}|(?!{_HEADING_PREFIX})(?:[^\n]++\n?|\n))*+"
_MARKDOWN_HEADING = rf"\A{_HEADING_PREFIX}([^\n]*+)"


def _split_title_and_text(section: Column, pattern: str) -> tuple[Column, Column]:
    return F.when(
        section.rlike(pattern), F.regexp_extract(section, pattern, 1)
    ), F.regexp_replace(section, pattern, "")


def _strip_boilerplate(html: Column) -> Column:
    """Remove head, nav and footer elements by tracking nesting depth. ``<body>`` ends an unclosed ``<head>``."""

    def merge_fragment(acc: Column, fragment: Column) -> Column:
        depth = (
            F.when(
                fragment.rlike(rf"(?i)\A<{_BOILERPLATE}[^>]*+(?<!/)"), acc["depth"] + 1
            )
            .when(
                fragment.rlike(rf"(?i)\A</{_BOILERPLATE}"),
                F.greatest(acc["depth"] - 1, F.lit(0)),
            )
            .when(fragment.rlike(rf"(?i)\A{_BODY}"), 0)
            .otherwise(acc["depth"])
        )
        content = F.when(
            depth == 0,
            F.regexp_replace(fragment, rf"(?i)\A</{_BOILERPLATE}[^>]*+>", ""),
        ).otherwise("")
        return F.struct(
            depth.alias("depth"), F.concat(acc["kept"], content).alias("kept")
        )

    fragments = F.split(html, rf"(?i)(?=</?{_BOILERPLATE}|{_BODY})")
    return F.aggregate(
        fragments,
        F.struct(F.lit(0).alias("depth"), F.lit("").alias("kept")),
        merge_fragment,
    )["kept"]


def split_html_sections(body: Column) -> Column:
    """Split HTML at h1-h6 into ``(title, text)`` structs, stripping boilerplate and tags. Entities stay encoded."""
    content = _strip_boilerplate(F.regexp_replace(body, _COMMENT_SCRIPT_OR_STYLE, ""))

    def parse_section(section: Column) -> Column:
        title, text = (
            F.regexp_replace(part, _TAG, " ")
            for part in _split_title_and_text(section, _HTML_HEADING)
        )
        return F.struct(title.alias("title"), text.alias("text"))

    return F.transform(F.split(content, r"(?i)(?=<h[1-6][\s/>])"), parse_section)


def split_markdown_sections(body: Column) -> Column:
    """Split Markdown into ``(title, text)`` structs at headings outside fenced code blocks."""

    def parse_section(section: Column) -> Column:
        title, text = _split_title_and_text(section, _MARKDOWN_HEADING)
        return F.struct(title.alias("title"), text.alias("text"))

    return F.transform(
        F.regexp_extract_all(body, F.lit(_MARKDOWN_SECTION), 0), parse_section
    )


def extract_link_targets(body: Column) -> Column:
    """Return the distinct targets of a page's HTML and Markdown links, with URL fragments removed."""
    matches = (
        F.regexp_extract_all(body, F.lit(pattern), 1)
        for pattern in (r'href="([^"]*+)"', r"\]\(([^)]*+)\)")
    )
    return F.array_distinct(
        F.transform(
            coalesce_to_empty_array(F.concat(*matches)),
            lambda target: F.substring_index(target, "#", 1),
        )
    )
