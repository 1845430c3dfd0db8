"""Domain constants and configurable business rules for the audits."""

from dataclasses import dataclass

# Card status values from the card processor.
VALID_CARD = "0 (VALID CARD)"
WARM_CARD = "2 (WARM CARD)"
PICK_UP_CARD = "10 (PICK UP, SPECIAL CONDITION)"
AUTO_LOCKED_CARD = "50 (AUTO LOCKED CARD)"

# CRM verdicts: the card is active or blocked; fraud was confirmed (yes) or not (no).
ACTIVE = "Активна"
BLOCKED = "Заблокирована"
FRAUD = "ДА"
NOT_FRAUD = "НЕТ"

# CRM outcomes for customers unreachable by SMS: no phone, no mobile phone.
UNREACHABLE_OUTCOMES = ("Нет телефона", "Нет мобильного телефона")

# Labels in the SMS report: no message was sent; the message has no case in the CRM.
REASON_NO_SMS = "Нет SMS"
REASON_NO_CASE = "Нет в CRM"

# SMS gateway delivery states: delivered, rejected, queued.
DELIVERED = "Доставлено"
REJECTED = "Отклонено"
QUEUED = "В очереди"

# Comment prefix that marks a promised callback, as in "Перезвонить в 14:30".
CALLBACK_MARKER = "Перезвонить"

# Timestamp formats used in the exports.
DAY_FIRST_FORMAT = "dd.MM.yyyy HH:mm:ss"
YEAR_FIRST_FORMAT = "yyyy-MM-dd HH:mm:ss"


@dataclass(frozen=True)
class StatusRule:
    """Expected case values for a card in ``status``. A ``fraud_flag`` of None allows any value."""

    status: str
    card_state: str
    fraud_flag: str | None = None


@dataclass(frozen=True)
class Rules:
    """Configuration for the three audits. Defaults follow the desk's standard procedures.

    Attributes:
        time_layouts: Accepted formats for timestamps exported as strings.
        strict_times: If true, an unparseable change or case timestamp fails the job; otherwise it
            becomes null.
        phone_width: Number of trailing characters used to match phones, ignoring country prefixes.
        match_null_keys: Whether joins on phone, agent and operation id are null-safe.
        ignored_status: Status set automatically by the processor, so not attributable to staff.
        keyed_status: Status whose comment ends with the case's transaction id.
        key_width: Length of the transaction id in the comment.
        status_rules: Expected case verdict for each status. Unlisted statuses always pass.
        sms_card_state: Card state that makes a case eligible for an SMS.
        sms_fraud_flag: Fraud flag that makes a case eligible for an SMS.
        unreachable_outcomes: Outcomes that exempt a case from the SMS requirement.
        default_year: Year assumed for an operation whose message contains only day and month.
        first_call_status: Fraud status of blocks that require a first call.
        ignored_phone_prefix: Dialled prefix of calls excluded as not belonging to the desk.
        agent_prefix_width: Length of the line number that telephony prepends to agent names.
        callback_marker: Comment prefix that marks a promised callback.
        grace_minutes: Grace period for the first call, measured from first handling.
        tolerance_minutes: Maximum difference between the actual and promised callback time.
        sla_minutes: Maximum time from block to first handling.
    """

    time_layouts: tuple[str, ...] = (DAY_FIRST_FORMAT, YEAR_FIRST_FORMAT)
    strict_times: bool = False
    phone_width: int = 10
    match_null_keys: bool = True

    ignored_status: str = AUTO_LOCKED_CARD
    keyed_status: str = WARM_CARD
    key_width: int = 11
    status_rules: tuple[StatusRule, ...] = (
        StatusRule(VALID_CARD, ACTIVE),
        StatusRule(WARM_CARD, BLOCKED, NOT_FRAUD),
        StatusRule(PICK_UP_CARD, BLOCKED, FRAUD),
    )

    sms_card_state: str = BLOCKED
    sms_fraud_flag: str = NOT_FRAUD
    unreachable_outcomes: tuple[str, ...] = UNREACHABLE_OUTCOMES
    default_year: int = 2023

    first_call_status: str = "L"
    ignored_phone_prefix: str = "48"
    agent_prefix_width: int = 4
    callback_marker: str = CALLBACK_MARKER
    grace_minutes: int = 30
    tolerance_minutes: int = 10
    sla_minutes: int = 30


DEFAULT_RULES = Rules()
