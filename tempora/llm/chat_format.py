"""Chat formatting: turns become marked text segments with a loss flag each.

A ``Template`` declares the markers, the roles that are learned from and the
allowed order of roles.  A finite-state machine over the roles checks the turn
order.  Text that could be mistaken for a marker is escaped, and ``read_back``
recovers roles and texts exactly.  Everything runs in built-in functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.llm.tables import let

START = "start"
INVALID = "invalid"


class Template(NamedTuple):
    """Markers all begin with ``control``; ``escape`` breaks up ``control`` where a text contains it."""

    control: str = "<|"
    escape: str = "\\"
    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>\n"
    learned_roles: tuple[str, ...] = ("assistant",)
    #: Allowed steps of the state machine: the state is the last role.
    steps: tuple[tuple[str, str], ...] = (
        (START, "system"), (START, "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user"))
    final_states: tuple[str, ...] = ("assistant",)


CHAT = Template()


def escaped(text: Column, t: Template = CHAT) -> Column:
    """``text`` with the escape character doubled and ``control`` split by one, so that no marker is left."""
    doubled = F.replace(text, F.lit(t.escape), F.lit(t.escape * 2))
    return F.replace(doubled, F.lit(t.control), F.lit(t.control[0] + t.escape + t.control[1:]))


def unescaped(text: Column, t: Template = CHAT) -> Column:
    """The inverse of ``escaped``: each escape character goes, and what follows it stays."""
    return F.regexp_replace(text, rf"(?s)\{t.escape}(.)", "$1")


def end_state(roles: Column, t: Template = CHAT) -> Column:
    """The state after all roles; ``invalid`` once a step is not allowed."""
    steps = F.array(*(F.lit(f"{a}>{b}") for a, b in t.steps))
    return F.aggregate(roles, F.lit(START), lambda state, role: F.when(
        F.array_contains(steps, F.concat(state, F.lit(">"), role)), role).otherwise(F.lit(INVALID)))


def format_chats(df: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per ``conv_id`` of ``df`` (conv_id, turn, role, text), with all its turns.

    * ``segments``: array of (text, loss) in order.  Only texts of learned
      roles are under the loss; markers never are.
    * ``formatted``: the segments' texts joined.
    * ``valid``: whether the roles follow the template's order to a final state.

    Rows go by turn, NULL turns first, equal turns by role and text; repeated
    rows count as turns.  NULL roles and texts count as empty (and an empty
    role is not valid).  NULL is a conversation id like any other.  Further
    columns are ignored.  A conversation is one training example, so its turns
    meet in one row; different conversations never do.
    """
    t = template
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = df.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    opening = lambda x: F.concat(F.lit(t.turn), escaped(x["role"], t), F.lit(t.text))
    segments = F.flatten(F.transform("turns", lambda x: F.array(
        part(opening(x), F.lit(False)),
        part(escaped(x["text"], t), x["role"].isin(*t.learned_roles)),
        part(F.lit(t.end), F.lit(False)))))
    valid = end_state(F.transform("turns", lambda x: x["role"]), t).isin(*t.final_states)
    return (chats.select("conv_id", segments.alias("segments"), valid.alias("valid"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_back(formatted: Column, template: Template = CHAT) -> Column:
    """The turns of a formatted conversation: array of (role, text)."""
    t = template
    literal = lambda s: "\\Q" + s + "\\E"
    pieces = F.filter(F.split(formatted, literal(t.turn)), lambda p: p != "")

    def turn(piece: Column) -> Column:
        body = F.substring(piece, F.lit(1), F.length(piece) - len(t.end))
        return let(F.split(body, literal(t.text)), lambda halves: F.struct(
            unescaped(F.get(halves, F.lit(0)), t).alias("role"), unescaped(F.get(halves, F.lit(1)), t).alias("text")))

    return F.transform(pieces, turn)


def learned_text(segments: Column, template: Template = CHAT) -> Column:
    """All text under the loss, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"], template)), "")


def chat_digests(df: DataFrame, template: Template = CHAT) -> DataFrame:
    """What the formatted conversations of ``df`` say, read back from the output, as counts and digests."""
    turns = read_back(F.col("formatted"), template)
    told = F.transform("told", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return (format_chats(df, template)
            .select("conv_id", "valid", "formatted", turns.alias("told"), learned_text(F.col("segments"), template).alias("learned"))
            .select("conv_id", F.size("told").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "valid"))
