"""Infer a wrapper, a union-free regular expression that matches all given pages of a site.

The wrapper is initialised from the first page, and each subsequent page is aligned with it. Text
mismatches become text slots. Mismatched tags become a repeated group if they recur nearby, and an
optional group otherwise. See Crescenzi, Mecca and Merialdo, "RoadRunner" (2001).
"""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

from starmart.llm.markup import TEXT, Node, walk

# Maximum number of siblings per repetition when a repeated group is first detected.
_MAX_PERIOD = 4

# Pending (target, source) merges. A queue is used because page depth can exceed the recursion limit.
_MergeQueue = deque[tuple["Term", "Term"]]


class Term:
    """An element or text slot of a wrapper, with the page ``nodes`` it has matched.

    Only terms with the same ``role`` are aligned. A container without a class or id is ambiguous,
    so its role also includes a hash of its first child's role.
    """

    def __init__(self, node: Node, children: list["Term"], merges: _MergeQueue):
        self.tag = node.tag
        self.label = node.label
        self.furniture = node.furniture
        self.nodes = [node]
        self.body = _collapse_repeats(
            [Group({term.role: term}) for term in children], merges
        )
        self.anonymous = node.label in ("div", "td")
        self.role = (
            node.label,
            hash(self.body[0].role) if self.anonymous and self.body else None,
        )

    def absorb(self, other: "Term", merges: _MergeQueue) -> None:
        """Generalise this term to also match ``other``, queueing child merges in ``merges``."""
        smaller_nodes, self.nodes = sorted([other.nodes, self.nodes], key=len)
        self.nodes += smaller_nodes
        if self.body or other.body:
            self.body = _align_groups(self.body, other.body, merges)

    def children(self) -> Iterator["Term"]:
        """Iterate over the direct child terms."""
        return (member for group in self.body for member in group.members.values())

    def parts(self) -> list:
        """Return the strings and groups used to render this term."""
        return (
            [TEXT]
            if self.tag == TEXT
            else [f"<{self.label}>", *self.body, f"</{self.tag}>"]
        )

    def __str__(self) -> str:
        tokens, stack = [], [self]
        while stack:
            if isinstance(part := stack.pop(), str):
                tokens.append(part)
            else:
                stack.extend(reversed(part.parts()))
        return "".join(tokens)


@dataclass(eq=False)
class Group:
    """A single term, or several terms keyed by role that repeat together and are each optional."""

    members: dict[tuple, Term]
    optional: bool = False
    repeated: bool = False

    @property
    def role(self) -> tuple:
        """The alignment key, which is the role of the first member."""
        return next(iter(self.members))

    def take_members(self, other: "Group", merges: _MergeQueue) -> None:
        """Add each member of ``other``, or queue a merge if its role already exists."""
        for role, term in other.members.items():
            if self.members.setdefault(role, term) is not term:
                merges.append((self.members[role], term))

    def recurs_in(self, other: "Group") -> bool:
        """Return whether the groups share a role.

        Anonymous containers only count if either group is optional or repeated.
        """
        has_quantifier = (
            self.optional or self.repeated or other.optional or other.repeated
        )
        shared_roles = self.members.keys() & other.members.keys()
        return any(
            has_quantifier or not self.members[role].anonymous for role in shared_roles
        )

    def parts(self) -> list:
        """Return the strings and terms used to render this group."""
        pattern = list(self.members.values())
        if len(pattern) > 1:
            pattern = [part for term in pattern for part in ("(", term, ")?")]
        if self.repeated:
            return ["(", *pattern, ")*" if self.optional else ")+"]
        return ["(", *pattern, ")?"] if self.optional else pattern


def _collapse_repeats(groups: list[Group], merges: _MergeQueue) -> list[Group]:
    """Collapse each span from a term to its next occurrence into one repeated group."""
    collapsed = groups[:1]
    for group in groups[1:]:
        distance = 1
        while distance <= min(_MAX_PERIOD, len(collapsed)):
            if not collapsed[-distance].recurs_in(group):
                distance += 1
                continue
            span = [*collapsed[-distance:], group]
            del collapsed[-distance:]
            group, distance = span[0], 1
            for other in span[1:]:
                group.take_members(other, merges)
            group.optional, group.repeated = all(part.optional for part in span), True
        collapsed.append(group)
    return collapsed


def _align_groups(
    current: list[Group], new: list[Group], merges: _MergeQueue
) -> list[Group]:
    """Align two group sequences and merge them into one that matches both."""
    current_roles = [group.role for group in current]
    new_roles = [group.role for group in new]
    roles_match = current_roles == new_roles
    matches = [(0, 0, len(current))]
    if not roles_match:
        matches = SequenceMatcher(None, current_roles, new_roles).get_matching_blocks()
    merged, current_end, new_end = [], 0, 0
    for current_start, new_start, size in matches:
        for unmatched in current[current_end:current_start] + new[new_end:new_start]:
            unmatched.optional = True
            merged.append(unmatched)
        current_end = current_start + size
        new_end = new_start + size
        for group, other in zip(
            current[current_start:current_end], new[new_start:new_end]
        ):
            group.take_members(other, merges)
            group.optional |= other.optional
            group.repeated |= other.repeated
            merged.append(group)
    return merged if roles_match else _collapse_repeats(merged, merges)


def _apply_merges(merges: _MergeQueue) -> None:
    while merges:
        term, other = merges.popleft()
        term.absorb(other, merges)


def _build_page_wrapper(page: Node) -> Term:
    """Build the wrapper for a single page bottom-up."""
    terms, merges = {}, deque()
    for node in reversed(list(walk(page))):
        terms[node] = Term(node, [terms.pop(child) for child in node.children], merges)
        _apply_merges(merges)
    return terms[page]


def infer_wrapper(pages: Iterable[Node]) -> Term:
    """Infer a wrapper from one or more pages. Each node is assigned to exactly one term."""
    terms = map(_build_page_wrapper, pages)
    wrapper = next(terms)
    for term in terms:
        _apply_merges(deque([(wrapper, term)]))
    return wrapper
