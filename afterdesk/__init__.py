"""Retrospective audits of a bank's fraud desk, built on Apache Spark.

The desk suspends cards, sends SMS to cardholders and calls customers about blocked payments. This
package reads the desk's daily exports and reports incorrect, late or missing actions.
"""

from afterdesk.rules import Rules, StatusRule

__all__ = ["Rules", "StatusRule"]
