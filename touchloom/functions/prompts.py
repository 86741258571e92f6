"""Prompt templates for summarizing a customer's history with the chat model."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchloom.functions.text import null_to_empty

SUMMARY_WORDS = 30


@dataclass(frozen=True)
class PromptTemplate:
    """An instruction with a ``{name}`` placeholder for the customer, and a history item label."""

    template: str = (
        "Summarize the contacts with customer {name} in one paragraph of at most "
        f"{SUMMARY_WORDS} words."
    )
    label: str = "Email:"

    def instruction(self, name: Column | str) -> Column:
        """Render the instruction for a customer name, treating null as ''."""
        return F.replace(F.lit(self.template), F.lit("{name}"), null_to_empty(name))

    def item(self, description: Column | str) -> Column:
        """Render a history item as the label and the description, each followed by a newline."""
        return F.concat(
            F.lit(f"{self.label}\n"), null_to_empty(description), F.lit("\n")
        )


DEFAULT_PROMPT_TEMPLATE = PromptTemplate()
