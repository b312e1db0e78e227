"""Turning trees of replies into training conversations.

Messages answer one another, so that a conversation may have many branches. Self-joins follow the path
from every message to its root: each round joins a message to the one that its path has reached, which
doubles the length covered. The branches that end in a leaf are ranked by their mean score, and each
chosen one becomes a text with a marked-up turn per message. Work and memory grow with the number of
messages, however long a conversation is.

Control strings inside texts and roles are escaped, so that the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.store import stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Put one more backslash between `<` and `|`, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """Undo `escaped`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escaped_role(role: Column) -> Column:
    for character, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(character), F.lit(code))
    return role


def _unescaped_role(role: Column) -> Column:
    for character, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(character))
    return role


def ancestors(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The length and score of each message's path, and who stands above whom.

    The first table has conv_id, node, size and score, the sums over the path from the root to the message.
    Then follow, for each power of two, tables of conv_id, node and above, the message 2**k steps up, for
    those messages that have one. A message whose parent is null or missing is a root. Messages that
    answer each other in a circle, and those below them, have no root and are not in the first table.
    """
    known = messages.select("conv_id", F.col("node").alias("parent"), F.lit(True).alias("known"))
    above = F.when(F.col("known"), F.col("parent")).alias("above")
    state = messages.join(known, ["conv_id", "parent"], "left").select("conv_id", "node", above, F.lit(1).cast("long").alias("size"), "score")
    state = stored(state, "message-paths")
    complete, above_by_power, before = state.where("above is null"), [], None
    while (count := (open_ones := state.where("above is not null")).count()) and count != before:
        before = count
        above_by_power.append(open_ones.select("conv_id", "node", "above"))
        upper = complete.unionByName(open_ones).select("conv_id", F.col("node").alias("above"), F.col("above").alias("next"), F.col("size").alias("upper_size"), F.col("score").alias("upper_score"))
        longer = open_ones.join(upper, ["conv_id", "above"]).select("conv_id", "node", F.col("next").alias("above"), (F.col("size") + F.col("upper_size")).alias("size"), (F.col("score") + F.col("upper_score")).alias("score"))
        state = stored(longer, "message-paths")
        complete = complete.unionByName(state.where("above is null"))
    return complete.drop("above"), above_by_power


def best_branches(messages: DataFrame, branches: int) -> DataFrame:
    """conv_id, branch (from 1), step (from 1), node: the `branches` best paths from a root to a leaf.

    Branches are ranked by mean score, then length, then the id of the leaf. Only the chosen ones are
    written out, from the leaf up: first the message the largest power of two above it, then those
    half as far above the ones known so far, until all steps are filled.
    """
    complete, above_by_power = ancestors(messages)
    answered = messages.select("conv_id", F.col("parent").alias("node")).where("node is not null").distinct()
    rank = Window.partitionBy("conv_id").orderBy(F.desc(F.col("score") / F.col("size")), F.desc("size"), "node")
    leaves = complete.join(answered, ["conv_id", "node"], "left_anti").withColumn("branch", F.row_number().over(rank))
    steps = stored(leaves.where(F.col("branch") <= branches).select("conv_id", "branch", F.col("size").alias("step"), "node"), "branch-steps")
    for power, above in reversed(list(enumerate(above_by_power))):
        higher = steps.where(F.col("step") > 1 << power).join(above, ["conv_id", "node"])
        steps = steps.unionByName(stored(higher.select("conv_id", "branch", (F.col("step") - (1 << power)).alias("step"), F.col("above").alias("node")), "branch-steps"))
    return steps


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """conv_id, branch, formatted, trained: the best branches of each conversation as texts.

    `messages` has conv_id, node (unique within a conversation), parent, role, text and score; null
    roles and texts count as empty, null scores as 0. `trained` has the ranges of code points, end
    exclusive, that the loss covers: the text of each assistant turn. Messages without conv_id or node
    are left out.
    """
    empty = F.lit("")
    messages = messages.where("conv_id is not null and node is not null").select("conv_id", "node", "parent", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"), F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    steps = best_branches(messages, branches)
    head = F.concat(F.lit(TURN_START), _escaped_role(F.col("role")), F.lit("\n"))
    turns = steps.join(messages, ["conv_id", "node"]).select("conv_id", "branch", "step", "role", head.alias("head"), escaped(F.col("text")).alias("body"))
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit(f"{TURN_END}\n")))
    before = Window.partitionBy("conv_id", "branch").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.length("head")
    trained = F.when(F.col("role") == TRAINED_ROLE, F.struct(start.alias("start"), (start + F.length("body")).alias("end")))
    turns = turns.select("conv_id", "branch", F.struct("step", "turn", trained.alias("trained")).alias("turn"))
    ordered = turns.groupBy("conv_id", "branch").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    spans = F.filter(F.transform("turns", lambda t: t["trained"]), lambda s: s.isNotNull())
    return ordered.select("conv_id", "branch", F.array_join(F.col("turns.turn"), "").alias("formatted"), spans.alias("trained"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of role and text."""
    turns = F.split(formatted, r"<\|im_end\|>\n")
    turns = F.slice(turns, F.lit(1), F.size(turns) - 1)
    role = lambda t: F.substring_index(t, "\n", 1)
    return F.transform(turns, lambda t: F.struct(_unescaped_role(F.replace(role(t), F.lit(TURN_START), F.lit(""))).alias("role"), unescaped(F.substr(t, F.length(role(t)) + 2)).alias("text")))


def thread_messages(conversations: DataFrame) -> DataFrame:
    """Messages for conversations without branches: each row of a conversation answers the one before, by turn."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("node"))
    return rows.select("conv_id", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format threads (conv_id, turn, role, text), and sum up what can be read back from the result.

    conv_id, n_turns, turns_sha256 over role and text with a line break after each, loss_chars and
    loss_sha256 of the text that the loss covers, and formatted_chars.
    """
    made = format_conversations(thread_messages(conversations))
    loss = F.array_join(F.transform("trained", lambda s: unescaped(F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
    made = made.select("conv_id", read_turns(F.col("formatted")).alias("turns"), loss.alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
