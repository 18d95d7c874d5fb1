"""Declared column names and types of the source and warehouse tables.

Timestamps carry no zone and mean UTC, so no result depends on a session's time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
MONEY = DecimalType(28, 2)


def declare(**types: DataType) -> StructType:
    """A schema of nullable columns, in the order given."""
    return StructType([StructField(name, kind) for name, kind in types.items()])


def extend(schema: StructType, **types: DataType) -> StructType:
    """``schema`` with more columns at its end."""
    return StructType([*schema, *declare(**types)])


def require_schema(actual: StructType, expected: StructType) -> None:
    """Raise, naming every difference, unless both have the same columns and types."""
    found = {field.name: field.dataType.simpleString() for field in actual}
    wanted = {field.name: field.dataType.simpleString() for field in expected}
    differences = [
        f"{name} is {found.get(name, 'missing')}, expected {wanted.get(name, 'no such column')}"
        for name in {**wanted, **found}
        if found.get(name) != wanted.get(name)
    ]
    if differences:
        raise ValueError("schema mismatch: " + "; ".join(differences))


TAPE = declare(
    as_of_date=DATE,
    orderid=TEXT,
    soldto=TEXT,
    soldpool=TEXT,
    soldamt=DOUBLE,
    original=DOUBLE,
    balance=DOUBLE,
    applied_total=DOUBLE,
    adjusted_total=DOUBLE,
    credited_total=DOUBLE,
    preloads=DOUBLE,
    cash_applied_total=DOUBLE,
    cashbalance=DOUBLE,
    applied_inmonth=DOUBLE,
    adjusted_inmonth=DOUBLE,
    credited_inmonth=DOUBLE,
    cash_applied_inmonth=DOUBLE,
    spv=DOUBLE,
    duration=INT,
    contracthostid=TEXT,
    account_name=TEXT,
    client_grade=TEXT,
    industry=TEXT,
    channel=TEXT,
    contractstate=TEXT,
    accountstate=TEXT,
    backup_payment_client=TEXT,
    salary=DOUBLE,
    salary_range=TEXT,
    pmttype=TEXT,
    tenure=DOUBLE,
    pcpddays=DOUBLE,
    status=TEXT,
    contractual_co=TEXT,
    contractual_co_date=DATE,
    contractual_co_bal=DOUBLE,
    bankrupttype=TEXT,
    termstatus=TEXT,
    termdate=DATE,
    accountid=TEXT,
    invamt=DOUBLE,
    empstatus=TEXT,
    payfreq=TEXT,
    hiredate=DATE,
    originationdate=DATE,
    lastapplydate=DATE,
    firstduedate=DATE,
    nextduedate=DATE,
    numpmts=INT,
    remainingpayments=INT,
    over2500=TEXT,
    eligible=TEXT,
    reason=TEXT,
    facilitystatus=TEXT,
    lessfrequentthanmonthly=TEXT,
    modification_flg=TEXT,
    exclusionreason=TEXT,
    default_in_month=DOUBLE,
    returns_in_month=DOUBLE,
    contractversion=INT,
    order_cancelled=DOUBLE,
    order_shipped=DOUBLE,
    order_unshipped=DOUBLE,
    gracedays=INT,
    order_type=TEXT,
    repurchased_in_month=DOUBLE,
)

PRELOADS = declare(orderid=TEXT, imp_date=DATE, preloads=AMOUNT, received_at=TIMESTAMP)

# The contract's amounts: exact in the system of record, doubles on the change feed.
CONTRACT_AMOUNTS = dict(
    invamt=AMOUNT,
    intrate=DecimalType(9, 4),
    ordernetamt=AMOUNT,
    overunderamt=AMOUNT,
    netprincipal=AMOUNT,
    soldamt=AMOUNT,
    prevbalance=AMOUNT,
    maxpcamt=AMOUNT,
    minpcamt=AMOUNT,
    coamt=AMOUNT,
    corevamt=AMOUNT,
    original=AMOUNT,
    balance=AMOUNT,
    credited=AMOUNT,
    adjusted=AMOUNT,
    applied=AMOUNT,
    firstapplyamt=AMOUNT,
    lastapplyamt=AMOUNT,
    feesoriginal=AMOUNT,
    feesbalance=AMOUNT,
    feespdamt=AMOUNT,
    feespddays=DecimalType(5, 0),
    deporiginal=AMOUNT,
    depbalance=AMOUNT,
    pcpdamt=AMOUNT,
    feespdcnt=DecimalType(3, 0),
    versiontargetamt=AMOUNT,
    collsoldamt=AMOUNT,
    collwarradj=AMOUNT,
    collredirectpmts=AMOUNT,
    order_total=AMOUNT,
    order_shipped=AMOUNT,
    order_unshipped=AMOUNT,
    order_cancelled=AMOUNT,
    contractual_co_bal=AMOUNT,
)

CONTRACTS = declare(
    orderid=TEXT,
    contractid=TEXT,
    accountid=TEXT,
    contracthostid=TEXT,
    contractstate=TEXT,
    soldto=TEXT,
    soldpool=TEXT,
    solddate=DATE,
    creationdate=TIMESTAMP,
    nightlyupdate=TIMESTAMP,
    contractversion=DecimalType(2, 0),
    numpmts=DecimalType(4, 0),
    invoice_no=DecimalType(18, 0),
    legacy_ref=DecimalType(38, 0),
    **CONTRACT_AMOUNTS,
)

CONTRACT_CHANGE = declare(
    orderid=TEXT,
    contractid=TEXT,
    contractstate=TEXT,
    soldto=TEXT,
    soldamt=DOUBLE,
    solddate=DATE,
    soldpool=TEXT,
    balance=DOUBLE,
    cdc_field=TIMESTAMP,
)

CONTRACT_STAGE = extend(CONTRACT_CHANGE, loaded_at=TIMESTAMP)

# As the warehouse keeps it. A row that no message wrote has no offset, and so loses a tie.
VERSIONED_STAGE = extend(CONTRACT_STAGE, msg_offset=LONG)

CONTRACT_FEED = declare(
    msg_offset=LONG, arrived_at=TIMESTAMP, msg_key=TEXT, payload=TEXT
)

CONTRACT_ACTIVITY = declare(orderid=TEXT, activity_type=TEXT, activity_date=DATE)

ACCOUNTS = declare(
    acctrefno=LONG,
    loan_number=TEXT,
    accountid=TEXT,
    creationdate=TIMESTAMP,
    launch_type=TEXT,
)

COLLATERAL = declare(
    collateral_id=LONG,
    acctrefno=LONG,
    userdef03=TEXT,
    userdef04=TEXT,
    userdef06=TEXT,
    userdef08=TEXT,
    userdef11=TEXT,
    userdef14=TEXT,
    userdef18=TEXT,
    userdef19=TEXT,
)

TRANSACTIONS = declare(
    transrefno=LONG,
    acctrefno=LONG,
    reversal_transrefno=LONG,
    batch_no=LONG,
    transaction_code=INT,
    transaction_type=INT,
    payment_method_no=INT,
    transaction_amount=AMOUNT,
    transaction_date=DATE,
    gl_date=DATE,
    date_due=DATE,
    transaction_reference_no=TEXT,
    payment_method_reference=TEXT,
    user_reference=TEXT,
    transaction_description=TEXT,
    userdef04=TEXT,
)

TRANSACTION_CODES = declare(
    transaction_code=INT,
    set_of_books_id=INT,
    cust_trx_type_id=INT,
    name=TEXT,
    account_class=TEXT,
    code_description=TEXT,
    trans_type=TEXT,
    action=TEXT,
    type=TEXT,
    base_classification=TEXT,
    financial_classification=TEXT,
    tc_balance_affected1=TEXT,
    tc_transaction_description=TEXT,
    default_status=TEXT,
)

GL_POSTINGS = declare(
    transrefno=LONG, transcode=INT, gl_credit_string=TEXT, gl_debit_string=TEXT
)

PAYMENT_BATCHES = declare(batch_no=LONG, batch_reference=TEXT, deposit_date=DATE)

SESSION_LOG = declare(
    pid=LONG, usename=TEXT, state=TEXT, query_start=TIMESTAMP, query=TEXT
)

PARTY_RECORDS = declare(
    record_id=LONG,
    party_type=TEXT,
    party_id=TEXT,
    valid_from=DATE,
    account_name=TEXT,
    client_grade=TEXT,
    industry=TEXT,
    backup_payment_client=TEXT,
    payfreq=TEXT,
    gracedays=INT,
    channel=TEXT,
    pmttype=TEXT,
    order_type=TEXT,
    salary=DOUBLE,
    hiredate=DATE,
    empstatus=TEXT,
    termstatus=TEXT,
    termdate=DATE,
    bankrupttype=TEXT,
)

INSTALMENTS = declare(
    instalment_id=LONG, orderid=TEXT, due_date=DATE, amount_due=AMOUNT
)

BUYBACKS = declare(
    buyback_id=LONG,
    orderid=TEXT,
    buyback_date=DATE,
    bought_from=TEXT,
    buyback_amount=AMOUNT,
)

EMPLOYEES = declare(
    employee_id=LONG,
    contracthostid=TEXT,
    eligible_from=DATE,
    eligible_to=DATE,
    hiredate=DATE,
    salary=DOUBLE,
    age_band=TEXT,
    work_site=TEXT,
    email_opt_in=TEXT,
    first_order_date=DATE,
)

SOURCE_TABLES = {
    "tape_daily": TAPE,
    "preload_imports": PRELOADS,
    "contract_master": CONTRACTS,
    "contract_stage": CONTRACT_STAGE,
    "contract_feed": CONTRACT_FEED,
    "contract_activity": CONTRACT_ACTIVITY,
    "loan_accounts": ACCOUNTS,
    "loan_collateral": COLLATERAL,
    "loan_txns": TRANSACTIONS,
    "txn_codes": TRANSACTION_CODES,
    "gl_postings": GL_POSTINGS,
    "payment_batches": PAYMENT_BATCHES,
    "session_log": SESSION_LOG,
    "party_records": PARTY_RECORDS,
    "instalment_schedule": INSTALMENTS,
    "contract_buybacks": BUYBACKS,
    "eligible_employees": EMPLOYEES,
}
