"""DuckDB reference queries used by the tests to verify the output of the ledger jobs."""

_TODAY = "DATE '2024-06-15'"
_EMAIL = r"'[A-Za-z0-9_%+''-]+(\.[A-Za-z0-9_%+''-]+)*@([A-Za-z0-9-]+\.)+[A-Za-z]{2,}'"
_DESCRIPTION = "coalesce(nullif(description, ''), 'Unspecified') AS description"
_PAYER_NAME = "upper(string_split(payer, '@')[1][1]) || string_split(payer, '@')[1][2:] AS payer_name"
_WHOLE_MONTHS = f"""(
date_diff('month', {_TODAY}, due_date)
- (due_date > {_TODAY} AND day(due_date) < 15)::INT + (due_date < {_TODAY} AND day(due_date) > 15)::INT
)::INT"""
_DAYS_LEFT = (
    f"(due_date - ({_TODAY} + to_months({_WHOLE_MONTHS}))::DATE)::INT AS days_left"
)

PEOPLE = f"""
WITH seen AS (
    SELECT person AS email, 1 AS batch FROM expenses
    UNION ALL SELECT payer, 2 FROM payment_requests UNION ALL SELECT payer, 3 FROM payments
)
SELECT email, upper(email[1]) || split_part(email, '@', 1)[2:] AS display_name,
       ['expenses', 'payment_requests', 'payments'][min(batch)] AS first_seen_in
FROM seen WHERE regexp_full_match(email, {_EMAIL}) GROUP BY email
"""

VALIDATED_EXPENSES = f"""
SELECT expense_id, person, {_DESCRIPTION}, amount, expense_date,
       CASE WHEN regexp_full_match(person, {_EMAIL}) IS NOT TRUE THEN 'bad_person'
            WHEN amount IS NULL OR expense_date IS NULL THEN 'incomplete'
            WHEN expense_date > {_TODAY} THEN 'future_date' ELSE 'accepted' END AS status
FROM expenses
"""

_REQUEST_VALIDATION_CTES = """
queue AS MATERIALIZED (
    SELECT r.*, e.expense_id IS NULL AS is_unknown, person, e.amount AS cap, expense_date,
           row_number() OVER (PARTITION BY r.expense_id ORDER BY request_id) AS place
    FROM payment_requests r LEFT JOIN kept e ON e.expense_id = r.expense_id
),
judged(expense_id, place, request_id, status, accepted_total) AS (
    SELECT DISTINCT expense_id, 0::BIGINT, NULL::BIGINT, '', 0::DECIMAL(28,2) FROM queue
    UNION ALL
    SELECT q.expense_id, q.place, q.request_id,
           CASE WHEN is_unknown THEN 'unknown_expense'
                WHEN payer || amount || due_date || person || cap || expense_date IS NULL THEN 'incomplete'
                WHEN accepted_total + amount > cap THEN 'over_amount'
                WHEN due_date < expense_date THEN 'due_too_early'
                WHEN payer = person THEN 'self_request' ELSE 'accepted' END AS verdict,
           accepted_total + if(verdict = 'accepted', amount, 0)
    FROM judged j JOIN queue q ON q.expense_id = j.expense_id AND q.place = j.place + 1
)
"""

VALIDATED_REQUESTS = f"""
WITH RECURSIVE kept AS (FROM expenses), {_REQUEST_VALIDATION_CTES}
SELECT request_id, expense_id, status, accepted_total FROM judged WHERE place > 0
"""

VALIDATED_PAYMENTS = f"""
SELECT p.*, CASE WHEN r.request_id IS NULL THEN 'unknown_request'
                 WHEN (p.payer = r.payer) IS NOT TRUE THEN 'wrong_payer'
                 WHEN (payment_date <= {_TODAY}) IS NOT TRUE THEN 'bad_date' ELSE 'accepted' END AS status,
       if(status = 'accepted', amount, NULL) AS amount_paid
FROM payments p LEFT JOIN payment_requests r ON r.request_id = p.request_id
"""

PAID_REQUESTS = f"""
SELECT * REPLACE (is_paid OR first_paid_on IS NOT NULL AS is_paid)
FROM payment_requests LEFT JOIN (
    SELECT request_id, payer, min(payment_date) AS first_paid_on FROM payments
    WHERE payment_date <= {_TODAY} GROUP BY ALL
) USING (request_id, payer)
"""

ALL_EXPENSES = f"""
SELECT 'submitted' AS origin, expense_id AS source_id, person, {_DESCRIPTION}, amount, expense_date
FROM expenses
UNION ALL
SELECT 'payment', request_id, payer, {_DESCRIPTION}, r.amount, payment_date
FROM payments JOIN payment_requests r USING (request_id, payer) JOIN expenses USING (expense_id)
WHERE payment_date <= {_TODAY}
"""

EXPENSE_TOTALS = """
SELECT expense_id, e.amount, count(request_id) AS requests,
       coalesce(sum(r.amount), 0)::DECIMAL(28,2) AS requested,
       (e.amount - requested)::DECIMAL(28,2) AS available,
       coalesce(sum(r.amount) FILTER (is_paid), 0)::DECIMAL(28,2) AS received,
       (e.amount - received)::DECIMAL(28,2) AS nett, (nett = 0) IS TRUE AS fully_repaid
FROM expenses e LEFT JOIN payment_requests r USING (expense_id) GROUP BY expense_id, e.amount
"""

OPEN_EXPENSES = f"""
SELECT expense_id, person, expense_date, {_DESCRIPTION}, amount, requested, received, nett,
       (sum(amount) OVER (PARTITION BY person))::DECIMAL(28,2) AS grand_total
FROM expenses JOIN ({EXPENSE_TOTALS}) USING (expense_id, amount) WHERE person IS NOT NULL QUALIFY nett <> 0
"""

REQUESTS_SENT = f"""
SELECT request_id, person, {_PAYER_NAME}, {_DESCRIPTION}, {_DAYS_LEFT}, r.amount,
       coalesce(sum(r.amount) OVER (PARTITION BY person), 0)::DECIMAL(28,2) AS grand_total
FROM payment_requests r JOIN expenses USING (expense_id) WHERE person IS NOT NULL
"""

REQUESTS_RECEIVED = f"""
SELECT request_id, payer, {_PAYER_NAME}, person AS requester, {_DESCRIPTION}, {_DAYS_LEFT}, r.amount, is_paid,
       coalesce(sum(r.amount) OVER (PARTITION BY payer), 0)::DECIMAL(28,2) AS grand_total,
       coalesce(sum(if(is_paid, 0, r.amount)) OVER (PARTITION BY payer), 0)::DECIMAL(28,2) AS unpaid_total
FROM payment_requests r JOIN expenses USING (expense_id) WHERE payer IS NOT NULL
"""

REQUESTS_BY_URGENCY = f"""
SELECT request_id, expense_id, due_date, is_paid, {_DAYS_LEFT}, (due_date - {_TODAY})::INT AS total_days,
       row_number() OVER (PARTITION BY expense_id ORDER BY days_left NULLS LAST, request_id) AS list_position
FROM payment_requests JOIN expenses USING (expense_id)
"""

_ENTRIES_CTE = """
entries AS (
    SELECT person, 'own' AS side, amount, false AS is_paid FROM kept
    UNION ALL SELECT person, 'sent', r.amount, is_paid FROM asked r JOIN kept USING (expense_id)
    UNION ALL SELECT payer, 'received', r.amount, is_paid FROM asked r JOIN kept USING (expense_id)
)
"""
_FILTERED_SUM = "coalesce(sum(amount) FILTER ({}), 0)::DECIMAL(28,2)"

PERSON_BALANCES = f"""
WITH kept AS (FROM expenses), asked AS (FROM payment_requests), {_ENTRIES_CTE}
SELECT person, {_FILTERED_SUM.format("side = 'own'")} AS expense_total, {_FILTERED_SUM.format("side = 'sent'")} AS sent_total,
       {_FILTERED_SUM.format("side = 'sent' AND NOT is_paid")} AS sent_unpaid,
       {_FILTERED_SUM.format("side = 'received'")} AS received_total,
       {_FILTERED_SUM.format("side = 'received' AND NOT is_paid")} AS received_unpaid
FROM entries WHERE person IS NOT NULL GROUP BY person
"""

POSITIONS = f"""
WITH RECURSIVE kept AS (FROM expenses WHERE person || amount IS NOT NULL AND expense_date <= {_TODAY}),
{_REQUEST_VALIDATION_CTES},
asked AS (
    FROM ({PAID_REQUESTS}) WHERE request_id IN (SELECT request_id FROM judged WHERE status = 'accepted')
),
{_ENTRIES_CTE}
SELECT person, {_FILTERED_SUM.format("side = 'own'")} AS spent, {_FILTERED_SUM.format("side = 'sent' AND is_paid")} AS received,
       {_FILTERED_SUM.format("side = 'sent' AND NOT is_paid")} AS owed_to_me,
       {_FILTERED_SUM.format("side = 'received' AND is_paid")} AS paid_out,
       {_FILTERED_SUM.format("side = 'received' AND NOT is_paid")} AS i_owe,
       (spent + paid_out - received)::DECIMAL(28,2) AS nett
FROM entries GROUP BY person
"""

DEBT_GROUPS = """
WITH RECURSIVE debts AS (
    SELECT payer, person FROM payment_requests JOIN expenses USING (expense_id)
    WHERE NOT is_paid AND payer <> person
),
links(a, b) AS MATERIALIZED (SELECT payer, person FROM debts UNION SELECT person, payer FROM debts),
reach(person, origin) AS (
    SELECT a, a FROM links UNION SELECT b, origin FROM reach JOIN links ON a = person WHERE origin < b
)
SELECT person, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY person
"""
