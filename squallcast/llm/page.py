"""Main content extraction for a single web page."""

from bisect import bisect_right
from collections.abc import Container, Iterable
from itertools import accumulate

from squallcast.llm.html_names import BLOCK_TAGS, CONTENT_MARKERS
from squallcast.llm.html_tree import Element, HtmlTree, find_outermost_elements

# A recurring subtree with fewer paragraph characters than this is never treated as a republished article.
_MIN_ARTICLE_CHARS = 100


class Page:
    """A parsed HTML page that exposes subtrees for template detection and extracts the main text."""

    def __init__(self, html: str):
        self._tree = HtmlTree(html)
        self._titles = [
            element for element in self._tree.elements if element.tag == "h1"
        ]
        self._articles = self._marked_articles()

    def subtrees(self) -> list[Element]:
        """Return the template candidates: all block elements except the marked article and its ancestors."""
        return [
            block
            for block in self._tree.elements
            if block.tag in BLOCK_TAGS and not self._holds_article(block)
        ]

    def inside_articles(self, blocks: Iterable[Element]) -> list[Element]:
        """Return the blocks inside elements marked as articles. Being inside the main section is not enough."""
        articles = find_outermost_elements(
            [article for article in self._articles if article.mark == "article"]
        )
        return [block for block in blocks if _find_enclosing_element(articles, block)]

    def template_subtrees(self, template_hashes: Container[int]) -> list[Element]:
        """Return the subtrees whose hash is in ``template_hashes``.

        The match with the most paragraph text is excluded if it contains the title or if no other paragraph would
        remain. In that case it is an article that was republished with different surrounding content.
        """
        matches = [
            block for block in self.subtrees() if block.subtree_hash in template_hashes
        ]
        outermost = find_outermost_elements(matches)
        longest = max(outermost, key=lambda block: block.paragraph_chars, default=None)
        if longest is None or longest.paragraph_chars < _MIN_ARTICLE_CHARS:
            return matches
        covers_all_paragraphs = (
            sum(block.paragraph_chars for block in outermost)
            == self._tree.root.paragraph_chars
        )
        if covers_all_paragraphs or (self._titles and longest.holds(self._titles[-1])):
            return [block for block in matches if not longest.holds(block)]
        return matches

    def main_text(self, exclude: Iterable[Element] = ()) -> str:
        """Return the article text, one block per line, without boilerplate or the subtrees in ``exclude``."""
        fragments = self._tree.fragments
        keep_mask = (
            self._covered(self._articles)
            if self._articles
            else bytearray([1]) * len(fragments)
        )
        for element in find_outermost_elements(
            [*exclude, *filter(self._is_furniture, self._tree.elements)]
        ):
            keep_mask[element.start : element.end] = bytes(element.end - element.start)
        if not (self._articles and self._articles[0].mark == "article") and (
            containers := self._titled_boxes(keep_mask)
        ):
            keep_mask = map(min, keep_mask, self._covered(containers))
        blocks = [[]]
        for fragment, is_kept in zip(fragments, keep_mask):
            if fragment is None:
                blocks.append([])
            elif is_kept:
                blocks[-1].append(fragment)
        return "\n".join(
            filter(
                None, [" ".join("".join(block).split()) for block in blocks if block]
            )
        )

    def _is_furniture(self, element: Element) -> bool:
        is_link_list = element.is_layout and element.link_chars > 0.8 * element.chars
        if not (element.is_furniture or is_link_list) or self._holds_article(element):
            return False
        # Some sites wrap the whole page in a single form, or in a container named after the article's sidebar.
        text_ratio = element.chars / self._tree.root.chars
        has_title = any(map(element.holds, self._titles[-1:]))
        is_wrapper = (has_title and text_ratio > 0.5) or (
            element.tag == "form" and text_ratio > 0.9
        )
        return bool(self._articles) or not is_wrapper

    def _holds_article(self, element: Element) -> bool:
        return element.tag in ("html", "body") or any(
            map(element.holds, self._articles[:1])
        )

    def _marked_articles(self) -> list[Element]:
        """Return the elements marked as content, largest first: articles, falling back to the main section.

        Teasers and reader comments are often marked as articles too, but have no title or are nested in boilerplate.
        A marked element inside boilerplate is used only if there is very little text outside the boilerplate.
        """
        elements = self._tree.elements
        boilerplate = find_outermost_elements(
            [element for element in elements if element.is_furniture]
        )
        for marker in CONTENT_MARKERS:
            if candidates := find_outermost_elements(
                [
                    e
                    for e in elements
                    if e.mark == marker and not _find_enclosing_element(boilerplate, e)
                ]
            ):
                titled = find_outermost_elements(
                    [
                        article
                        for title in self._titles
                        if (article := _find_enclosing_element(candidates, title))
                    ]
                )
                return sorted(titled or candidates, key=lambda element: -element.chars)
        non_boilerplate_chars = self._tree.root.chars - sum(
            element.chars for element in boilerplate
        )
        nested_candidates = [
            element
            for element in elements
            if element.mark and element.chars > 10 * non_boilerplate_chars
        ]
        return (
            [max(nested_candidates, key=lambda element: element.chars)]
            if nested_candidates
            else []
        )

    def _titled_boxes(self, keep_mask: bytearray) -> list[Element]:
        """Find the content containers of a page with no marked article.

        Returns the innermost container that has the title and most of the retained text, along with all elements that
        have the same tag and classes.
        """
        title = next((title for title in self._titles if keep_mask[title.start]), None)
        if title is None:
            return []
        lengths = [
            len(text.strip()) if text and is_kept else 0
            for text, is_kept in zip(self._tree.fragments, keep_mask)
        ]
        cum_chars = [0, *accumulate(lengths)]
        cum_fragments = [0, *accumulate(map(bool, lengths))]
        for container in self._tree.elements:
            has_most_text = (
                2 * (cum_chars[container.end] - cum_chars[container.start])
                - title.chars
                > cum_chars[-1]
            )
            # A title followed by a single line is only the article header.
            if (
                container.holds(title)
                and has_most_text
                and cum_fragments[container.end] - cum_fragments[title.end] > 1
            ):
                return [
                    e
                    for e in self._tree.elements
                    if (e.tag, e.classes) == (container.tag, container.classes)
                ]
        return []

    def _covered(self, elements: list[Element]) -> bytearray:
        mask = bytearray(len(self._tree.fragments))
        for element in find_outermost_elements(elements):
            mask[element.start : element.end] = bytes([1]) * (
                element.end - element.start
            )
        return mask


def _find_enclosing_element(
    candidates: list[Element], target: Element
) -> Element | None:
    """Return the candidate that contains ``target``, if any. Candidates must be disjoint and in document order."""
    index = bisect_right(candidates, target.start, key=lambda element: element.start)
    return (
        candidates[index - 1] if index and candidates[index - 1].holds(target) else None
    )
