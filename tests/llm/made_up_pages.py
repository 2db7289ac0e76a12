"""Invented web pages whose article text is known.

``python -m tests.llm.made_up_pages`` prints labelled blocks of such pages, the
table that the extraction of article text is trained on.
"""

from __future__ import annotations

import numpy as np

from gatewatch.llm.html import FEATURES, read_blocks

# Opening and closing tags around a whole page or article, with names that mislead.
WRAPPERS = [("<form id=aspnetForm>", "</form>"), ("<div class='page header-fixed'>", "</div>"),
            ("<div class='site comments-open'>", "</div>"), ("<div class='content with-header'>", "</div>")]


class PageMaker:
    """Makes pages; ``kept`` has the texts of the last one's article."""

    def __init__(self, seed: int) -> None:
        self.rng = np.random.default_rng(seed)
        self.kept: set[str] = set()
        self.made = 0

    def chance(self, share: float) -> bool:
        return self.rng.random() < share

    def one_of(self, *values):
        return values[self.rng.integers(len(values))]

    def text(self, low: int, high: int, links: float = 0.0, keep: bool = False) -> str:
        """Words that occur once, between ``low`` and ``high`` of them, mostly few; a share of them is linked."""
        n = int(round(np.exp(self.rng.uniform(np.log(low), np.log(high)))))
        words = [f"w{self.made + i}" for i in range(n)]
        self.made += n
        if keep:
            self.kept.add(" ".join(words))
        linked = int(round(n * links))
        return f"<a href=/x>{' '.join(words[:linked])}</a> {' '.join(words[linked:])}" if linked else " ".join(words)

    def links(self) -> str:
        return "<ul>" + "".join(f"<li>{self.text(1, 8, 1)}</li>" for _ in range(self.rng.integers(2, 9))) + "</ul>"

    def article(self) -> str:
        parts, tag = [f"<h1>{self.text(1, 14, self.one_of(0, 0, 1), keep=True)}</h1>"], self.one_of("p", "div")
        for i in range(self.one_of(1, 1, 2, 4, 8)):
            if self.chance(0.2):
                parts.append(f"<h2>{self.text(1, 8, self.one_of(0, 1), keep=True)}</h2>")
            parts.append(f"<{tag}>{self.text(self.one_of(2, 20) if i else 20, 150, self.one_of(0, 0, 0.1, 0.3), keep=True)}</{tag}>")
            if self.chance(0.2):
                items = "".join(f"<li>{self.text(1, 30, keep=True)}</li>" for _ in range(self.rng.integers(2, 6)))
                parts.append(f"<ul>{items}</ul>")
            if self.chance(0.2):
                parts.append(self.links())
        if self.chance(0.5):
            parts.append(f"<p>{self.text(2, 12, self.one_of(0, 0, 1), keep=True)}</p>")
        if self.chance(0.1):
            parts = [f"<div class=text-widget>{part}</div>" for part in parts]
        return "".join(parts)

    def before(self) -> str:
        return "".join([
            self.one_of("<header>{}</header>", "<div id=header>{}</div>", "<div>{}</div>").format(self.text(1, 10)),
            self.one_of("<nav>{}</nav>", "<div class=menu>{}</div>", "<div>{}</div>").format(self.links()),
            f"<div class=cookie-notice><p>{self.text(8, 40)}</p></div>" if self.chance(0.3) else ""])

    def after(self) -> str:
        comments = "".join(f"<li class=comment><p>{self.text(3, 80)}</p></li>" for _ in range(self.one_of(1, 5, 20, 60)))
        return "".join([
            f"<div id=comments><ol>{comments}</ol></div>" if self.chance(0.4) else "",
            f"<div class=related>{self.links()}<p>{self.text(8, 40)}</p></div>" if self.chance(0.3) else "",
            self.one_of("<aside>{}</aside>", "<div class=sidebar>{}</div>").format(
                self.links() + f"<p>{self.text(5, 60)}</p>") if self.chance(0.5) else ""])

    def page(self) -> str:
        self.kept = set()
        article = self.one_of("<article>{}</article>", "<main>{}</main>", "<div class=content>{}</div>").format(
            self.article() + (self.after() if self.chance(0.3) else ""))
        inner, outer = (self.one_of(*WRAPPERS) if self.chance(0.3) else ("", "") for _ in range(2))
        footer = self.one_of("<footer>{}</footer>", "<div id=footer>{}</div>", "<div>{}</div>").format(
            self.text(2, 12) + self.links())
        before, footer = (part if self.chance(0.7) else "" for part in (self.before(), footer))
        return f"<body>{outer[0]}{before}{inner[0]}{article}{self.after()}{inner[1]}{footer}{outer[1]}"


def labelled(seed: int, pages: int) -> dict[tuple[float, ...], int]:
    """Each different block of some pages and whether it is article text."""
    maker, found = PageMaker(seed), {}
    for _ in range(pages):
        texts, rows = read_blocks(maker.page())
        found |= {tuple(row.round(2).tolist()): int(t in maker.kept) for t, row in zip(texts, rows)}
    return found


if __name__ == "__main__":
    print(*FEATURES, "keep", sep=",")
    for row, keep in labelled(1, 80).items():
        print(*(f"{x:g}" for x in row), keep, sep=",")
