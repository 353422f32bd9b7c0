"""Parse HTML into a tree of block elements and text runs with markup-based confidence scores."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

SENTENCE_ENDS = (".", "!", "?")

# Density multipliers for likely boilerplate: a word in the element's class or id suggests it
# (HINTED), the class or id identifies it (NAMED), or the tag or role declares it (DECLARED).
HINTED, NAMED, DECLARED = 0.3, 0.01, 0.0001

# HTML elements that start a new block of text.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
_LINE_BREAKS = frozenset(["br", "hr"])

# Block elements that contain prose. Custom elements inside them are treated as inline.
_TEXT_CONTAINER_TAGS = HEADINGS | frozenset(
    "caption dd dt figcaption li p pre summary td th".split()
)

# Tags, and ARIA roles of the same name, that mark the main content of a page.
LANDMARKS = frozenset(["article", "main"])

# A header inside a section is not the page header; a footer inside a quotation is its attribution.
_SECTION_TAGS = LANDMARKS | {"section"}
_QUOTATION_TAGS = frozenset(["blockquote", "figure"])

# Void elements, and elements whose content is not prose.
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)

# `input` types that take no user input, or that also appear in lists within an article.
_PASSIVE_INPUTS = frozenset(["checkbox", "hidden", "radio"])

# Open elements that each start tag implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*HEADINGS, "p"], HEADINGS),
}

# Tags, roles, and class or id keywords that mark boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
# Some keywords are specific to page layout; the rest could also be the topic of an article.
_LAYOUT_WORDS = _ADVERT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment commentlist comments disqus footer masthead modal nav
    navbar newsletter pagination popup sidebar signup subscribe toolbar topbar widget""".split()
)
_BOILERPLATE_WORDS = _LAYOUT_WORDS | frozenset(
    """alert aside consent cookie cookies copyright foot gdpr login menu navigation notice pager
    recommended related replies reply respond share sharing side social""".split()
)
_PAGE_BOILERPLATE_WORDS = _BOILERPLATE_WORDS | {"header"}

# Modifier classes such as "has-sidebar" and "tag-cookies" do not identify an element's purpose.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
# Generated names such as "css-1ad3f" (unlike "ad300x250") can contain keywords by accident.
_GENERATED_NAME = re.compile(r"(?<![A-Za-z\d])[A-Za-z\d]*\d(?!x\d)[a-z][A-Za-z\d]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Node:
    """A block element, or a text run if `tag` is empty. Counts cover the whole subtree."""

    tag: str
    parent: "Node | None"
    text: str = ""
    classes: str = ""
    tag_trust: float = 1.0
    """Density multiplier based on the tag and role; 0 if the element is hidden."""
    name_trust: float = 1.0
    """Density multiplier based on class and id names; applies unless the element wraps the title."""
    subject: list[str] | None = None
    """Words in the id, if they are the only boilerplate signal and could be an article topic."""
    prompts: bool = False
    """Whether the element has its own form control, or the run has a link after its last sentence."""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    children: list["Node"] = field(default_factory=list, repr=False)

    @property
    def plain_chars(self) -> int:
        """The number of characters outside links."""
        return self.chars - self.link_chars


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, body first. Malformed markup is parsed best-effort."""
    builder = _TreeBuilder()
    # HTMLParser raises on unknown marked sections and on overlong character references.
    builder.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html.replace("<![", "<!-[")))
    if not re.match(r"<[A-Za-z/!?]", builder.rawdata):
        builder.close()
    builder.end_run()
    for node in builder.nodes[1:]:
        node.tag = builder.landmarks.get(node, node.tag)
        node.parent.children.append(node)
    for node in reversed(builder.nodes[1:]):
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + bool(node.tag)
        parent.links += node.links
        if node.subject and _is_named_after_heading(node):
            node.name_trust = HINTED
    return builder.nodes


def filter_by_tag(nodes: Iterable[Node], tag: str) -> list[Node]:
    """Return the nodes with the given tag."""
    return [node for node in nodes if node.tag == tag]


def with_ancestors(nodes: Iterable[Node]) -> set[Node]:
    """Return `nodes` and all their ancestors."""
    visited = set()
    for node in nodes:
        while node and node not in visited:
            visited.add(node)
            node = node.parent
    return visited


class _TreeBuilder(HTMLParser):
    """Build the node tree. Inline elements create no nodes; they only mark text as linked or hidden."""

    def __init__(self):
        super().__init__()
        self.current = Node("body", None)
        self.nodes = [self.current]
        self.open_tags = Counter()
        self.landmarks: dict[Node, str] = {}
        self.run: list[str] = []
        self.run_links = self.run_link_chars = 0
        self.last_plain = ""
        # An unclosed link or skipped element ends with the block in which it was opened.
        self.link_host = self.silent_host = None
        self.silent_tag, self.silent_depth = "", 0
        # The outermost open element below the body that has a paragraph following any heading.
        self.text_host, self.has_heading = None, False

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is slow and not needed."""
        return end

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if not self.silent_depth and self._is_control(tag, attrs):
            self.current.prompts = True
        if tag in _BLOCKS or self._stands_alone(tag, attrs):
            self._open_block(tag, dict(attrs))
        elif self.silent_depth:
            self.silent_depth += tag == self.silent_tag
        elif tag in _LINE_BREAKS:
            self.end_run()
        elif tag in _IGNORED_TAGS or (
            attrs and self._is_silent_inline(tag, dict(attrs))
        ):
            self.silent_tag, self.silent_depth, self.silent_host = tag, 1, self.current
        elif tag == "a" and "href" in dict(attrs):
            self.link_host = self.current
            self.run_links += 1

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self._close_block() != tag:
                continue
        elif self.silent_depth:
            self.silent_depth -= tag == self.silent_tag
        elif tag == "a":
            self.link_host = None
        elif tag == "p":
            self.end_run()

    def handle_data(self, data: str) -> None:
        if not self.silent_depth:
            self.run.append(data)
            if self.link_host:
                self.run_link_chars += len(data.strip())
            elif not data.isspace():
                self.last_plain = data

    def end_run(self) -> None:
        """Flush the text buffered since the last block boundary into a node."""
        if self.run and (text := " ".join("".join(self.run).split())):
            node = Node("", self.current, text, chars=len(text))
            node.link_chars = min(self.run_link_chars, len(text))
            node.tags = node.links = max(self.run_links, node.link_chars > 0)
            if node.link_chars and not text.endswith(SENTENCE_ENDS):
                node.prompts = self.last_plain.rstrip().endswith(SENTENCE_ENDS)
            self.nodes.append(node)
        self.run, self.run_links, self.run_link_chars, self.last_plain = [], 0, 0, ""

    def _open_block(self, tag: str, attributes: dict) -> None:
        self.end_run()
        while self.current.tag == "p" or self.current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            is_embedded = self.silent_depth and self.silent_tag in _IGNORED_TAGS
            if is_embedded and self.silent_host is self.current:
                break
            self._close_block()
        self.has_heading |= tag in HEADINGS
        if tag == "p" and self.has_heading and self.current.parent:
            self.text_host = self.text_host or self.current
        node = self.current = Node(
            tag, self.current, classes=attributes.get("class") or ""
        )
        if (role := attributes.get("role")) in LANDMARKS:
            self.landmarks[node] = role
        is_attribution = tag == "footer" and node.parent.tag in _QUOTATION_TAGS
        if (
            tag in _BOILERPLATE_TAGS and not is_attribution
        ) or role in _BOILERPLATE_ROLES:
            node.tag_trust = DECLARED
        if attributes and _is_hidden(attributes):
            node.tag_trust = 0.0
        if tag == "form" or (tag == "header" and not self._in_article()):
            node.name_trust = NAMED
        elif attributes and tag not in HEADINGS:
            node.name_trust = _markup_confidence(tag, attributes, self._in_article())
            if node.name_trust < HINTED and self._in_article():
                node.subject = _id_words(tag, attributes)
        self.nodes.append(node)
        self.open_tags[tag] += 1

    def _close_block(self) -> str:
        self.end_run()
        closed, self.current = self.current, self.current.parent
        self.open_tags[closed.tag] -= 1
        if closed is self.link_host:
            self.link_host = None
        if closed is self.silent_host:
            self.silent_depth = 0
        if closed is self.text_host:
            self.text_host = None
        return closed.tag

    def _in_article(self) -> bool:
        """Return whether a header here would belong to a content section rather than the page."""
        return bool(self.text_host) or any(map(self.open_tags.get, _SECTION_TAGS))

    def _is_control(self, tag: str, attrs: list) -> bool:
        """Return whether the element is a form control.

        Buttons inside an article are excluded because they enlarge, play or share its content.
        """
        if tag == "input":
            return (dict(attrs).get("type") or "").lower() not in _PASSIVE_INPUTS
        return tag in ("select", "textarea") or (
            tag == "button" and not self.open_tags["article"]
        )

    def _stands_alone(self, tag: str, attrs: list) -> bool:
        """Return whether a custom element or inline ad is a standalone block outside any prose."""
        if "-" not in tag and not (attrs and _is_inline_advert(tag, dict(attrs))):
            return False
        in_text = (
            self.current.tag in _TEXT_CONTAINER_TAGS
            or self.last_plain
            or self.run_link_chars
        )
        return not in_text and not self.silent_depth

    @staticmethod
    def _is_silent_inline(tag: str, attributes: dict) -> bool:
        if tag in _VOID_TAGS or tag in ("html", "body"):
            return False
        return _is_hidden(attributes) or _is_inline_advert(tag, attributes)


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _is_inline_advert(tag: str, attributes: dict) -> bool:
    if tag not in ("a", "ins", "span"):
        return False
    names = _names(attributes.get("class")) + _names(attributes.get("id"))
    return any(map(_ADVERT_WORDS.issuperset, names))


def _markup_confidence(tag: str, attributes: dict, in_article: bool) -> float:
    """Return a density multiplier based on boilerplate keywords in the class, id and ARIA label.

    The result is `NAMED` if a class ends with a keyword ("site-footer"), the id or first class
    starts with a layout keyword ("ad-slot"), or the id consists entirely of keywords. Any other
    match gives `HINTED`. Section ids are often generated from the heading, so partial matches in
    them are ignored.
    """
    classes, ids = _names(attributes.get("class")), _names(attributes.get("id"))
    # Skip multi-word labels, which may be titles.
    if (label := attributes.get("aria-label") or "").isalpha():
        classes += _names(label)
    non_section_ids = [] if tag == "section" else ids
    words = {word for name in classes + non_section_ids for word in name}
    is_page_level = not in_article and words.isdisjoint(["article", "entry", "post"])
    keywords = _PAGE_BOILERPLATE_WORDS if is_page_level else _BOILERPLATE_WORDS
    matches_suffix = any(name[-1] in keywords for name in classes)
    matches_prefix = any(
        name[0] in _LAYOUT_WORDS for name in classes[:1] + non_section_ids
    )
    if matches_suffix or matches_prefix or any(map(keywords.issuperset, ids)):
        return NAMED
    return 1.0 if words.isdisjoint(keywords) else HINTED


def _id_words(tag: str, attributes: dict) -> list[str] | None:
    words = [word for name in _names(attributes.get("id")) for word in name]
    may_be_topic = words and _LAYOUT_WORDS.isdisjoint(words)
    return (
        words
        if may_be_topic and _markup_confidence(tag, attributes | {"id": ""}, True) == 1
        else None
    )


def _is_named_after_heading(node: Node) -> bool:
    """Return whether the node is prose with few links whose heading matches its id (`subject`)."""
    children = [child for child in node.children if child.chars]
    if len(children) < 2 or children[0].tag not in HEADINGS or children[1].tag != "p":
        return False
    heading = " ".join(run.text for run in children[0].children).lower()
    return (
        _NAME_WORD.findall(heading) == node.subject
        and node.link_chars < node.plain_chars / 2
    )


def _names(value: str | None) -> list[list[str]]:
    """Tokenize each name in an attribute value into lowercase words, skipping names with none."""
    names = (
        _GENERATED_NAME.sub("", _MODIFIER_CLASS.sub("", value)).split() if value else []
    )
    return [
        list(map(str.lower, words)) for words in map(_NAME_WORD.findall, names) if words
    ]
