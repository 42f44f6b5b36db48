"""The named queries restated as DuckDB SQL over the raw report tables.

They state what each query returns in plain SQL, independently of the Spark
plans, and the test suite compares the two. Each constant is a complete query
over tables named ``acceptance_report``, ``chargeback_report``,
``acceptance_updates`` and ``chargeback_updates``.
"""

_STAGED_TEMPLATE = r"""
staged_acceptance AS (
    SELECT
        external_ref,
        coalesce(status = 'TRUE', false) AS is_active,
        source, ref,
        TRY_CAST(regexp_replace(date_time, '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS transaction_timestamp,
        state,
        coalesce(cvv_provided = 'TRUE', false) AS cvv_provided,
        TRY_CAST(amount AS DECIMAL(18,2)) AS amount,
        country, currency,
        rates AS exchange_rates,
        TRY_CAST(json_extract_string(rates, '$.USD') AS DECIMAL(18,3)) AS usd_rate,
        TRY_CAST(json_extract_string(rates, '$.EUR') AS DECIMAL(18,3)) AS eur_rate,
        TRY_CAST(json_extract_string(rates, '$.GBP') AS DECIMAL(18,3)) AS gbp_rate,
        TRY_CAST(json_extract_string(rates, '$.CAD') AS DECIMAL(18,3)) AS cad_rate,
        TRY_CAST(json_extract_string(rates, '$.MXN') AS DECIMAL(18,3)) AS mxn_rate
    FROM {acceptance}
),
stage_acceptance AS (
    SELECT external_ref, is_active, source, ref, transaction_timestamp, state, cvv_provided, amount,
        country, currency, exchange_rates,
        CAST(transaction_timestamp AS DATE) AS transaction_date,
        CAST(year(transaction_timestamp) AS BIGINT) AS transaction_year,
        CAST(month(transaction_timestamp) AS BIGINT) AS transaction_month,
        CAST(dayofweek(transaction_timestamp) AS BIGINT) AS transaction_day_of_week,
        usd_rate, eur_rate, gbp_rate, cad_rate, mxn_rate,
        CASE
            WHEN currency = 'USD' THEN CAST(amount AS DOUBLE)
            WHEN currency = 'EUR' THEN CAST(amount AS DOUBLE) / NULLIF(CAST(eur_rate AS DOUBLE), 0)
            WHEN currency = 'GBP' THEN CAST(amount AS DOUBLE) / NULLIF(CAST(gbp_rate AS DOUBLE), 0)
            WHEN currency = 'CAD' THEN CAST(amount AS DOUBLE) / NULLIF(CAST(cad_rate AS DOUBLE), 0)
            WHEN currency = 'MXN' THEN CAST(amount AS DOUBLE) / NULLIF(CAST(mxn_rate AS DOUBLE), 0)
            ELSE CAST(amount AS DOUBLE) / NULLIF(CAST(usd_rate AS DOUBLE), 0)
        END AS amount_usd
    FROM staged_acceptance
),
stage_chargebacks AS (
    SELECT external_ref, coalesce(status = 'TRUE', false) AS is_active, source,
        coalesce(chargeback = 'TRUE', false) AS is_chargeback
    FROM {chargebacks}
),
joined AS (
    SELECT a.*, c.is_chargeback AS raw_is_chargeback,
        coalesce(c.is_chargeback, false) AS is_chargeback,
        c.external_ref IS NULL AS is_missing_chargeback_data
    FROM stage_acceptance a LEFT JOIN stage_chargebacks c ON a.external_ref = c.external_ref
),
payment_transactions AS (
    SELECT *,
        coalesce(state = 'ACCEPTED', false) AS is_accepted,
        coalesce(state = 'DECLINED', false) AS is_declined,
        CASE WHEN coalesce(state = 'ACCEPTED', false) AND NOT is_chargeback THEN amount_usd ELSE 0.0 END
            AS net_revenue_usd,
        CASE WHEN coalesce(state = 'ACCEPTED', false) THEN amount_usd ELSE 0.0 END AS gross_revenue_usd
    FROM joined
),
daily_metrics AS (
    SELECT transaction_date,
        count(*) AS total_transactions,
        count(*) FILTER (WHERE is_accepted) AS accepted_transactions,
        count(*) FILTER (WHERE is_declined) AS declined_transactions,
        count(*) FILTER (WHERE is_chargeback) AS chargeback_transactions,
        sum(gross_revenue_usd) AS daily_gross_revenue_usd,
        sum(net_revenue_usd) AS daily_net_revenue_usd,
        sum(CASE WHEN is_chargeback THEN amount_usd ELSE 0.0 END) AS daily_chargeback_amount_usd,
        avg(CASE WHEN is_accepted THEN amount_usd END) AS avg_accepted_amount_usd,
        avg(amount_usd) AS avg_transaction_amount_usd,
        count(*) FILTER (WHERE is_accepted) / count(*) * 100 AS acceptance_rate_pct,
        count(*) FILTER (WHERE is_declined) / count(*) * 100 AS decline_rate_pct,
        count(*) FILTER (WHERE is_chargeback) / NULLIF(count(*) FILTER (WHERE is_accepted), 0) * 100
            AS chargeback_rate_pct,
        count(DISTINCT country) AS unique_countries,
        count(DISTINCT currency) AS unique_currencies
    FROM payment_transactions GROUP BY transaction_date
),
country_metrics AS (
    SELECT country, currency,
        count(*) AS total_transactions,
        count(*) FILTER (WHERE is_accepted) AS accepted_transactions,
        count(*) FILTER (WHERE is_declined) AS declined_transactions,
        count(*) FILTER (WHERE is_chargeback) AS chargeback_transactions,
        sum(gross_revenue_usd) AS total_gross_revenue_usd,
        sum(net_revenue_usd) AS total_net_revenue_usd,
        sum(CASE WHEN is_chargeback THEN amount_usd ELSE 0.0 END) AS total_chargeback_amount_usd,
        sum(CASE WHEN is_declined THEN amount_usd ELSE 0.0 END) AS total_declined_amount_usd,
        avg(CASE WHEN is_accepted THEN amount_usd END) AS avg_accepted_amount_usd,
        avg(amount_usd) AS avg_transaction_amount_usd,
        min(CASE WHEN is_accepted THEN amount_usd END) AS min_accepted_amount_usd,
        max(CASE WHEN is_accepted THEN amount_usd END) AS max_accepted_amount_usd,
        count(*) FILTER (WHERE is_accepted) / count(*) * 100 AS acceptance_rate_pct,
        count(*) FILTER (WHERE is_declined) / count(*) * 100 AS decline_rate_pct,
        count(*) FILTER (WHERE is_chargeback) / NULLIF(count(*) FILTER (WHERE is_accepted), 0) * 100
            AS chargeback_rate_pct,
        count(*) FILTER (WHERE cvv_provided) AS transactions_with_cvv,
        count(*) FILTER (WHERE cvv_provided AND is_accepted) / NULLIF(count(*) FILTER (WHERE cvv_provided), 0) * 100
            AS cvv_acceptance_rate_pct,
        min(transaction_date) AS first_transaction_date,
        max(transaction_date) AS last_transaction_date
    FROM payment_transactions GROUP BY country, currency
),
payment_summary AS (
    SELECT transaction_date, country, currency,
        count(*) AS total_transactions,
        count(*) FILTER (WHERE is_accepted) AS accepted_transactions,
        count(*) FILTER (WHERE is_declined) AS declined_transactions,
        count(*) FILTER (WHERE is_chargeback) AS chargeback_transactions,
        sum(gross_revenue_usd) AS gross_revenue_usd,
        sum(net_revenue_usd) AS net_revenue_usd,
        sum(CASE WHEN is_chargeback THEN amount_usd ELSE 0.0 END) AS chargeback_amount_usd,
        avg(CASE WHEN is_accepted THEN amount_usd END) AS avg_accepted_amount_usd,
        avg(amount_usd) AS avg_transaction_amount_usd,
        count(*) FILTER (WHERE is_accepted) / count(*) * 100 AS acceptance_rate_pct,
        count(*) FILTER (WHERE is_chargeback) / NULLIF(count(*) FILTER (WHERE is_accepted), 0) * 100
            AS chargeback_rate_pct
    FROM payment_transactions GROUP BY transaction_date, country, currency
)
"""


def _staged(acceptance: str = "acceptance_report", chargebacks: str = "chargeback_report") -> str:
    return _STAGED_TEMPLATE.replace("{acceptance}", acceptance).replace("{chargebacks}", chargebacks).strip()


_STAGED = _staged()


def _with(body: str) -> str:
    return "WITH " + _STAGED + "\n" + body.strip()


STAGE_ACCEPTANCE = _with("SELECT * FROM stage_acceptance")
STAGE_CHARGEBACKS = _with("SELECT * FROM stage_chargebacks")
PAYMENT_TRANSACTIONS = _with("""
SELECT external_ref, is_active, source, ref, transaction_timestamp, state, cvv_provided, amount, country, currency,
    exchange_rates, transaction_date, transaction_year, transaction_month, transaction_day_of_week,
    usd_rate, eur_rate, gbp_rate, cad_rate, mxn_rate, amount_usd, raw_is_chargeback, is_chargeback,
    is_missing_chargeback_data, is_accepted, is_declined, net_revenue_usd, gross_revenue_usd
FROM payment_transactions""")
DAILY_METRICS = _with("SELECT * FROM daily_metrics ORDER BY transaction_date NULLS LAST")
COUNTRY_METRICS = _with("SELECT * FROM country_metrics ORDER BY total_net_revenue_usd DESC NULLS LAST")
PAYMENT_SUMMARY = _with("SELECT * FROM payment_summary")

ACCEPTANCE_RATE_OVER_TIME = _with("""
SELECT transaction_date, acceptance_rate_pct, accepted_transactions, declined_transactions, total_transactions
FROM daily_metrics ORDER BY transaction_date NULLS LAST""")
DECLINED_OVER_THRESHOLD = _with("""
SELECT country, currency, total_declined_amount_usd, declined_transactions, total_transactions, decline_rate_pct,
    round(total_declined_amount_usd / 1000000, 2) AS declined_amount_millions
FROM country_metrics WHERE total_declined_amount_usd > 25000000 ORDER BY total_declined_amount_usd DESC""")
MISSING_CHARGEBACKS = _with("""
SELECT external_ref, transaction_timestamp, transaction_date, country, currency, state, amount_usd,
    is_missing_chargeback_data,
    CASE WHEN state = 'ACCEPTED' THEN 'Accepted - Missing Chargeback Data'
         WHEN state = 'DECLINED' THEN 'Declined - Missing Chargeback Data'
         ELSE 'Unknown State' END AS transaction_status_note
FROM payment_transactions WHERE is_missing_chargeback_data
ORDER BY transaction_date DESC NULLS LAST, amount_usd DESC NULLS LAST""")
TOP_COUNTRIES_BY_REVENUE = _with("""
SELECT country, currency, total_net_revenue_usd, acceptance_rate_pct, chargeback_rate_pct
FROM country_metrics ORDER BY total_net_revenue_usd DESC NULLS LAST, country NULLS LAST, currency NULLS LAST
LIMIT 10""")
RECENT_DAILY_TREND = _with("""
SELECT transaction_date, total_transactions, accepted_transactions, daily_net_revenue_usd, acceptance_rate_pct
FROM daily_metrics WHERE transaction_date >= DATE '2019-06-30' - INTERVAL 30 DAY
ORDER BY transaction_date DESC""")
TOP_CHARGEBACK_COUNTRIES = _with("""
SELECT country, currency, chargeback_transactions, total_net_revenue_usd, chargeback_rate_pct
FROM country_metrics WHERE chargeback_transactions > 0
ORDER BY chargeback_rate_pct DESC NULLS LAST, country NULLS LAST, currency NULLS LAST LIMIT 10""")
SUMMARY_BETWEEN = _with("""
SELECT transaction_date, country, currency, total_transactions, accepted_transactions, gross_revenue_usd,
    net_revenue_usd, acceptance_rate_pct
FROM payment_summary WHERE transaction_date BETWEEN DATE '2019-01-01' AND DATE '2019-01-31'
ORDER BY transaction_date NULLS LAST, country NULLS LAST, currency NULLS LAST""")
CURRENCY_PERFORMANCE = _with("""
SELECT currency, count(DISTINCT country) AS countries_count, sum(total_transactions) AS total_transactions,
    sum(accepted_transactions) AS total_accepted, sum(total_net_revenue_usd) AS total_revenue,
    avg(acceptance_rate_pct) AS avg_acceptance_rate, avg(chargeback_rate_pct) AS avg_chargeback_rate
FROM country_metrics GROUP BY currency ORDER BY total_revenue DESC NULLS LAST""")
WEEKLY_METRICS = _with("""
SELECT CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
    sum(total_transactions) AS weekly_transactions, sum(accepted_transactions) AS weekly_accepted,
    sum(daily_net_revenue_usd) AS weekly_revenue, avg(acceptance_rate_pct) AS avg_acceptance_rate
FROM daily_metrics GROUP BY 1 ORDER BY 1 DESC NULLS LAST""")
MONTHLY_METRICS = _with("""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
    sum(total_transactions) AS monthly_transactions, sum(accepted_transactions) AS monthly_accepted,
    sum(daily_net_revenue_usd) AS monthly_revenue, avg(acceptance_rate_pct) AS avg_acceptance_rate
FROM daily_metrics GROUP BY 1 ORDER BY 1 DESC NULLS LAST""")
ACCEPTED_TRANSACTIONS = _with("""
SELECT external_ref, transaction_date, country, currency, state, amount_usd, is_chargeback,
    CASE WHEN is_chargeback THEN 'Yes' ELSE 'No' END AS has_chargeback
FROM payment_transactions WHERE state = 'ACCEPTED'
ORDER BY transaction_date DESC NULLS LAST, amount_usd DESC NULLS LAST, external_ref NULLS LAST, is_chargeback
LIMIT 100""")
CVV_IMPACT = _with("""
SELECT country, cvv_provided, count(*) AS transaction_count, count(*) FILTER (WHERE is_accepted) AS accepted_count,
    count(*) FILTER (WHERE is_accepted) / count(*) * 100 AS acceptance_rate_pct
FROM payment_transactions GROUP BY country, cvv_provided ORDER BY country NULLS LAST, cvv_provided""")
ACCEPTANCE_RATE_SUMMARY = _with("""
SELECT min(transaction_date) AS first_date, max(transaction_date) AS last_date, count(*) AS days,
    avg(acceptance_rate_pct) AS mean_rate_pct, min(acceptance_rate_pct) AS min_rate_pct,
    max(acceptance_rate_pct) AS max_rate_pct
FROM daily_metrics WHERE transaction_date IS NOT NULL""")
DAY_OF_WEEK_ACCEPTANCE = _with("""
SELECT transaction_day_of_week, count(*) AS total_transactions,
    count(*) FILTER (WHERE is_accepted) AS accepted_transactions,
    count(*) FILTER (WHERE is_declined) AS declined_transactions,
    count(*) FILTER (WHERE is_accepted) / count(*) * 100 AS acceptance_rate_pct,
    count(*) FILTER (WHERE is_declined) / count(*) * 100 AS decline_rate_pct
FROM payment_transactions GROUP BY transaction_day_of_week""")
ROLLING_ACCEPTANCE_RATE = _with("""
SELECT d.transaction_date, sum(w.total_transactions) AS window_transactions,
    sum(w.accepted_transactions) AS window_accepted, sum(w.daily_net_revenue_usd) AS window_net_revenue_usd,
    sum(w.accepted_transactions) / sum(w.total_transactions) * 100 AS window_acceptance_rate_pct
FROM daily_metrics d JOIN daily_metrics w
  ON w.transaction_date BETWEEN d.transaction_date - INTERVAL 6 DAY AND d.transaction_date
GROUP BY d.transaction_date""")
MART_ROLLUP_CONSISTENCY = _with("""
, rolled AS (SELECT transaction_date, sum(total_transactions) AS summary_total, sum(net_revenue_usd) AS summary_net
             FROM payment_summary GROUP BY transaction_date)
SELECT coalesce(d.transaction_date, r.transaction_date) AS transaction_date, d.total_transactions AS daily_total,
    r.summary_total, d.daily_net_revenue_usd AS daily_net, r.summary_net,
    coalesce(d.total_transactions = r.summary_total AND (
        (d.daily_net_revenue_usd IS NULL AND r.summary_net IS NULL) OR
        abs(d.daily_net_revenue_usd - r.summary_net) <= 1e-6 * greatest(abs(d.daily_net_revenue_usd), abs(r.summary_net), 1e-300)),
        false) AS matches
FROM daily_metrics d FULL OUTER JOIN rolled r ON d.transaction_date IS NOT DISTINCT FROM r.transaction_date""")
METRICS_ROLLUP = _with("""
SELECT CASE grouping(country, currency) WHEN 0 THEN 'pair' WHEN 1 THEN 'country' ELSE 'all' END AS level,
    country, currency, count(*) AS total_transactions, count(*) FILTER (WHERE is_accepted) AS accepted_transactions,
    sum(net_revenue_usd) AS net_revenue_usd,
    count(*) FILTER (WHERE is_accepted) / count(*) * 100 AS acceptance_rate_pct
FROM payment_transactions GROUP BY ROLLUP (country, currency)""")
TOP_TRANSACTIONS_PER_COUNTRY = _with("""
SELECT country, rank, external_ref, transaction_date, currency, amount_usd FROM (
    SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY amount_usd DESC,
        external_ref NULLS LAST, transaction_date NULLS LAST, currency NULLS LAST) AS INTEGER) AS rank,
        external_ref, transaction_date, currency, amount_usd
    FROM payment_transactions WHERE is_accepted AND amount_usd IS NOT NULL) WHERE rank <= 3""")
CURRENCY_MIX_BY_COUNTRY = _with("""
SELECT country, currency, count(*) AS transactions,
    sum(count(*)) OVER (PARTITION BY country) AS country_transactions,
    count(*) / sum(count(*)) OVER (PARTITION BY country) * 100 AS share_pct,
    sum(amount_usd) AS usd_amount
FROM stage_acceptance GROUP BY country, currency""")
MISSING_CHARGEBACK_SUMMARY = _with("""
SELECT country, state, count(*) AS transactions, count(*) FILTER (WHERE is_missing_chargeback_data) AS missing,
    count(*) FILTER (WHERE is_missing_chargeback_data) / count(*) * 100 AS missing_pct,
    sum(CASE WHEN is_missing_chargeback_data THEN amount_usd END) AS missing_amount_usd
FROM payment_transactions GROUP BY country, state""")
DAILY_RATE_STATS = _with("""
, long AS (
    SELECT transaction_date, 'USD' AS rate_currency, usd_rate AS rate FROM stage_acceptance
    UNION ALL SELECT transaction_date, 'EUR', eur_rate FROM stage_acceptance
    UNION ALL SELECT transaction_date, 'GBP', gbp_rate FROM stage_acceptance
    UNION ALL SELECT transaction_date, 'CAD', cad_rate FROM stage_acceptance
    UNION ALL SELECT transaction_date, 'MXN', mxn_rate FROM stage_acceptance)
SELECT transaction_date, rate_currency, count(*) AS rows_with_rate, min(rate) AS min_rate, max(rate) AS max_rate,
    CAST(avg(rate) AS DOUBLE) AS avg_rate
FROM long WHERE rate IS NOT NULL AND transaction_date IS NOT NULL GROUP BY transaction_date, rate_currency""")
MONTHLY_COUNTRY_METRICS = _with("""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month_start, country, currency,
    count(*) AS total_transactions, count(*) FILTER (WHERE is_accepted) AS accepted_transactions,
    count(*) FILTER (WHERE is_chargeback) AS chargeback_transactions, sum(net_revenue_usd) AS net_revenue_usd,
    count(*) FILTER (WHERE is_accepted) / count(*) * 100 AS acceptance_rate_pct,
    count(*) FILTER (WHERE is_chargeback) / NULLIF(count(*) FILTER (WHERE is_accepted), 0) * 100 AS chargeback_rate_pct
FROM payment_transactions GROUP BY 1, 2, 3""")
CHARGEBACKS_ON_UNACCEPTED = _with("""
SELECT external_ref, transaction_date, country, currency, state, amount_usd
FROM payment_transactions WHERE is_chargeback AND NOT is_accepted""")
NET_EXCEEDS_GROSS = _with("""
SELECT external_ref, state, is_chargeback, amount_usd, gross_revenue_usd, net_revenue_usd
FROM payment_transactions WHERE net_revenue_usd > gross_revenue_usd""")
UNMATCHED_TRANSACTIONS = _with("""
SELECT external_ref, transaction_date, country, currency, state, amount_usd FROM stage_acceptance a
WHERE NOT EXISTS (SELECT 1 FROM chargeback_report c WHERE c.external_ref = a.external_ref)""")
OWN_CURRENCY_CONVERSION = _with("""
, own AS (
    SELECT external_ref, currency, amount, amount_usd,
        TRY_CAST(json_extract_string(exchange_rates, '$."' || currency || '"') AS DECIMAL(18,3)) AS own_rate
    FROM stage_acceptance)
SELECT external_ref, currency, amount, own_rate, amount_usd,
    CASE WHEN currency = 'USD' THEN CAST(amount AS DOUBLE)
         ELSE CAST(amount AS DOUBLE) / NULLIF(CAST(own_rate AS DOUBLE), 0) END AS amount_usd_own
FROM own""")

CONVERSION_DISCREPANCY = _with("""
, own AS (
    SELECT currency, CAST(amount AS DOUBLE) AS amt, amount_usd,
        TRY_CAST(json_extract_string(exchange_rates, '$."' || currency || '"') AS DECIMAL(18,3)) AS own_rate
    FROM stage_acceptance),
conv AS (
    SELECT currency, amount_usd,
        CASE WHEN currency = 'USD' THEN amt ELSE amt / NULLIF(CAST(own_rate AS DOUBLE), 0) END AS amount_usd_own
    FROM own)
SELECT currency, count(*) AS rows,
    count(*) FILTER (WHERE (amount_usd IS NULL) <> (amount_usd_own IS NULL) OR (amount_usd IS NOT NULL
        AND amount_usd_own IS NOT NULL AND abs(amount_usd - amount_usd_own) > 1e-9 * greatest(abs(amount_usd),
        abs(amount_usd_own)))) AS rows_differ,
    sum(amount_usd) AS default_usd_total, sum(amount_usd_own) AS own_usd_total
FROM conv GROUP BY currency""")

CHECK_UNIQUE = _with("""
SELECT 'stage_acceptance' AS model, 'external_ref' AS column_name, external_ref AS value, count(*) AS occurrences
FROM stage_acceptance WHERE external_ref IS NOT NULL GROUP BY external_ref HAVING count(*) > 1
UNION ALL
SELECT 'stage_chargebacks', 'external_ref', external_ref, count(*)
FROM stage_chargebacks WHERE external_ref IS NOT NULL GROUP BY external_ref HAVING count(*) > 1
UNION ALL
SELECT 'payment_transactions', 'external_ref', external_ref, count(*)
FROM payment_transactions WHERE external_ref IS NOT NULL GROUP BY external_ref HAVING count(*) > 1
UNION ALL
SELECT 'daily_metrics', 'transaction_date', strftime(transaction_date, '%Y-%m-%d'), count(*)
FROM daily_metrics WHERE transaction_date IS NOT NULL GROUP BY transaction_date HAVING count(*) > 1""")

CHECK_NOT_NULL = _with("""
SELECT 'stage_acceptance' AS model, 'external_ref' AS column_name, count(*) FILTER (WHERE external_ref IS NULL) AS null_rows FROM stage_acceptance
UNION ALL SELECT 'stage_acceptance', 'transaction_timestamp', count(*) FILTER (WHERE transaction_timestamp IS NULL) FROM stage_acceptance
UNION ALL SELECT 'stage_acceptance', 'amount_usd', count(*) FILTER (WHERE amount_usd IS NULL) FROM stage_acceptance
UNION ALL SELECT 'stage_chargebacks', 'external_ref', count(*) FILTER (WHERE external_ref IS NULL) FROM stage_chargebacks
UNION ALL SELECT 'payment_transactions', 'external_ref', count(*) FILTER (WHERE external_ref IS NULL) FROM payment_transactions
UNION ALL SELECT 'payment_summary', 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM payment_summary
UNION ALL SELECT 'country_metrics', 'country', count(*) FILTER (WHERE country IS NULL) FROM country_metrics
UNION ALL SELECT 'daily_metrics', 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM daily_metrics""")

CHECK_ACCEPTED_VALUES = _with("""
SELECT state, count(*) AS occurrences FROM stage_acceptance
WHERE state IS NOT NULL AND state NOT IN ('ACCEPTED', 'DECLINED') GROUP BY state""")

CHECK_ACCEPTED_RANGE = _with("""
SELECT 'payment_summary' AS model, transaction_date, country, currency, acceptance_rate_pct FROM payment_summary
WHERE acceptance_rate_pct < 0 OR acceptance_rate_pct > 100
UNION ALL
SELECT 'country_metrics', CAST(NULL AS DATE), country, currency, acceptance_rate_pct FROM country_metrics
WHERE acceptance_rate_pct < 0 OR acceptance_rate_pct > 100""")

RUN_DATA_TESTS = _with("""
, results AS (
    SELECT 'stage_acceptance' AS model, 'external_ref' AS column_name, 'unique' AS "check",
        (SELECT count(*) FROM (SELECT external_ref FROM stage_acceptance WHERE external_ref IS NOT NULL
         GROUP BY external_ref HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'stage_chargebacks', 'external_ref', 'unique',
        (SELECT count(*) FROM (SELECT external_ref FROM stage_chargebacks WHERE external_ref IS NOT NULL
         GROUP BY external_ref HAVING count(*) > 1))
    UNION ALL SELECT 'payment_transactions', 'external_ref', 'unique',
        (SELECT count(*) FROM (SELECT external_ref FROM payment_transactions WHERE external_ref IS NOT NULL
         GROUP BY external_ref HAVING count(*) > 1))
    UNION ALL SELECT 'daily_metrics', 'transaction_date', 'unique',
        (SELECT count(*) FROM (SELECT transaction_date FROM daily_metrics WHERE transaction_date IS NOT NULL
         GROUP BY transaction_date HAVING count(*) > 1))
    UNION ALL SELECT 'stage_acceptance', 'external_ref', 'not_null', (SELECT count(*) FROM stage_acceptance WHERE external_ref IS NULL)
    UNION ALL SELECT 'stage_acceptance', 'transaction_timestamp', 'not_null', (SELECT count(*) FROM stage_acceptance WHERE transaction_timestamp IS NULL)
    UNION ALL SELECT 'stage_acceptance', 'amount_usd', 'not_null', (SELECT count(*) FROM stage_acceptance WHERE amount_usd IS NULL)
    UNION ALL SELECT 'stage_chargebacks', 'external_ref', 'not_null', (SELECT count(*) FROM stage_chargebacks WHERE external_ref IS NULL)
    UNION ALL SELECT 'payment_transactions', 'external_ref', 'not_null', (SELECT count(*) FROM payment_transactions WHERE external_ref IS NULL)
    UNION ALL SELECT 'payment_summary', 'transaction_date', 'not_null', (SELECT count(*) FROM payment_summary WHERE transaction_date IS NULL)
    UNION ALL SELECT 'country_metrics', 'country', 'not_null', (SELECT count(*) FROM country_metrics WHERE country IS NULL)
    UNION ALL SELECT 'daily_metrics', 'transaction_date', 'not_null', (SELECT count(*) FROM daily_metrics WHERE transaction_date IS NULL)
    UNION ALL SELECT 'stage_acceptance', 'state', 'accepted_values',
        (SELECT count(DISTINCT state) FROM stage_acceptance WHERE state IS NOT NULL AND state NOT IN ('ACCEPTED', 'DECLINED'))
    UNION ALL SELECT 'payment_summary', 'acceptance_rate_pct', 'accepted_range',
        (SELECT count(*) FROM payment_summary WHERE acceptance_rate_pct < 0 OR acceptance_rate_pct > 100)
    UNION ALL SELECT 'country_metrics', 'acceptance_rate_pct', 'accepted_range',
        (SELECT count(*) FROM country_metrics WHERE acceptance_rate_pct < 0 OR acceptance_rate_pct > 100))
SELECT model, column_name, "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM results""")

VALIDATE_ACCEPTANCE_REPORT = _with("""
, keyed AS (SELECT *, count(*) OVER (PARTITION BY external_ref) AS key_rows FROM stage_acceptance),
flagged AS (
    SELECT external_ref, ref, transaction_date, list_filter([
        CASE WHEN external_ref IS NULL THEN 'null_key' END,
        CASE WHEN external_ref IS NOT NULL AND key_rows > 1 THEN 'repeated_key' END,
        CASE WHEN transaction_timestamp IS NULL THEN 'null_timestamp' END,
        CASE WHEN state IS NOT NULL AND state NOT IN ('ACCEPTED', 'DECLINED') THEN 'bad_state' END,
        CASE WHEN amount_usd IS NULL THEN 'null_amount_usd' END], lambda x: x IS NOT NULL) AS reasons
    FROM keyed)
SELECT * FROM flagged WHERE len(reasons) > 0""")

_NUMBER = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

INVALID_RATES = r"""
WITH rows AS (
    SELECT external_ref, currency, rates,
        CASE WHEN currency IN ('EUR', 'GBP', 'CAD', 'MXN') THEN currency ELSE 'USD' END AS needed,
        CASE WHEN json_valid(rates) THEN json_type(rates) END AS kind
    FROM acceptance_report WHERE currency IS DISTINCT FROM 'USD'),
looked AS (
    SELECT *, CASE WHEN kind = 'OBJECT' THEN json_extract(rates, '$."' || needed || '"') END AS v FROM rows),
classified AS (
    SELECT external_ref, currency, rates,
        CASE WHEN rates IS NULL THEN 'null_rates'
             WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'malformed'
             WHEN v IS NULL OR CAST(v AS VARCHAR) = 'null' THEN 'missing_rate'
             WHEN NOT (regexp_full_match(CAST(v AS VARCHAR), '{num}')
                       OR (json_type(v) = 'VARCHAR' AND regexp_full_match(v ->> '$', '{num}'))) THEN 'non_numeric'
             WHEN TRY_CAST((CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' ELSE CAST(v AS VARCHAR) END)
                           AS DECIMAL(18,3)) = 0 THEN 'zero_rate'
        END AS problem
    FROM looked)
SELECT * FROM classified WHERE problem IS NOT NULL""".replace("{num}", _NUMBER)

CHARGEBACK_COVERAGE = """
WITH a AS (SELECT external_ref, count(*) AS n FROM acceptance_report GROUP BY external_ref),
c AS (SELECT external_ref, count(*) AS n FROM chargeback_report GROUP BY external_ref),
k AS (SELECT coalesce(a.external_ref, c.external_ref) AS external_ref, a.n AS acc_n, c.n AS cb_n
      FROM a FULL OUTER JOIN c ON a.external_ref = c.external_ref)
SELECT
    (SELECT count(*) FROM acceptance_report) AS acceptance_rows,
    (SELECT count(*) FROM chargeback_report) AS chargeback_rows,
    (SELECT count(*) FROM acceptance_report WHERE external_ref IS NULL) AS acceptance_null_keys,
    (SELECT count(*) FROM chargeback_report WHERE external_ref IS NULL) AS chargeback_null_keys,
    count(*) FILTER (WHERE acc_n IS NOT NULL) AS acceptance_keys,
    count(*) FILTER (WHERE cb_n IS NOT NULL) AS chargeback_keys,
    count(*) FILTER (WHERE acc_n > 1) AS acceptance_repeated_keys,
    count(*) FILTER (WHERE cb_n > 1) AS chargeback_repeated_keys,
    count(*) FILTER (WHERE acc_n IS NOT NULL AND cb_n IS NOT NULL) AS matched_keys,
    count(*) FILTER (WHERE acc_n IS NOT NULL AND cb_n IS NULL) AS acceptance_only_keys,
    count(*) FILTER (WHERE acc_n IS NULL AND cb_n IS NOT NULL) AS chargeback_only_keys
FROM k WHERE external_ref IS NOT NULL"""

ORPHAN_CHARGEBACKS = """
SELECT external_ref, status, source, chargeback, coalesce(chargeback = 'TRUE', false) AS is_chargeback
FROM chargeback_report c WHERE external_ref IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM acceptance_report a WHERE a.external_ref = c.external_ref)"""

PROFILE_REPORT = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS null_count,
    count(DISTINCT {c}) AS distinct_count, min({c}) AS min_value, max({c}) AS max_value,
    CAST(max(length({c})) AS BIGINT) AS max_length FROM acceptance_report"""
    for c in ("external_ref", "status", "source", "ref", "date_time", "state", "cvv_provided", "amount", "country",
              "currency", "rates"))

DEDUPE_ACCEPTANCE_REPORT = """
WITH d AS (
    SELECT external_ref, status, source, ref, date_time, state, cvv_provided, amount, country, currency, rates,
        count(*) AS copies
    FROM acceptance_report
    GROUP BY external_ref, status, source, ref, date_time, state, cvv_provided, amount, country, currency, rates)
SELECT *, external_ref IS NOT NULL AND count(*) OVER (PARTITION BY external_ref) > 1 AS conflicting FROM d"""

_TIMESTAMP_TEXT = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
                   r"(Z|[+-][0-9]{2}:?[0-9]{2})?")


def _rates_ok(col: str) -> str:
    return (f"""CASE WHEN json_valid({col}) AND json_type({col}) = 'OBJECT' THEN coalesce(list_bool_and(list_transform(
        json_extract({col}, '$.*'), lambda v: CAST(v AS VARCHAR) = 'null'
            OR regexp_full_match(CAST(v AS VARCHAR), '{_NUMBER}')
            OR (json_type(v) = 'VARCHAR' AND regexp_full_match(v ->> '$', '{_NUMBER}')))), true) ELSE false END""")


ACCEPTANCE_CHECKED = f"""
acc_checked AS (
    SELECT *, CASE
        WHEN external_ref IS NULL THEN 'null_key'
        WHEN NOT coalesce(regexp_full_match(date_time, '{_TIMESTAMP_TEXT}') AND TRY_CAST(regexp_replace(date_time,
            '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', '') AS TIMESTAMP) IS NOT NULL, false) THEN 'bad_timestamp'
        WHEN NOT coalesce(regexp_full_match(amount, '-?[0-9]+(\\.[0-9]+)?'), false) THEN 'bad_amount'
        WHEN rates IS NOT NULL AND NOT ({_rates_ok('rates')}) THEN 'bad_rates'
        WHEN NOT coalesce(state IN ('ACCEPTED', 'DECLINED'), false) THEN 'bad_state'
    END AS problem
    FROM acceptance_updates__source
)"""

_ACC_COLS = "external_ref, status, source, ref, date_time, state, cvv_provided, amount, country, currency, rates"
_CB_COLS = "external_ref, status, source, chargeback"


def _acceptance_merge(updates_filter: str = "TRUE") -> str:
    return f"""
acceptance_updates__source AS (SELECT * FROM acceptance_updates WHERE {updates_filter}),
{ACCEPTANCE_CHECKED.strip()},
acc_top AS (SELECT *, max(received_at) OVER (PARTITION BY external_ref) AS top_at
            FROM acc_checked WHERE problem IS NULL),
acc_latest AS (SELECT {_ACC_COLS}, max(received_at) AS received_at, max(delivery_id) AS delivery_id
               FROM acc_top WHERE received_at = top_at GROUP BY ALL),
acc_winners AS (SELECT * FROM acc_latest WHERE external_ref IN (
                SELECT external_ref FROM acc_latest GROUP BY external_ref HAVING count(*) = 1)),
merged_acceptance AS (
    SELECT {_ACC_COLS} FROM acceptance_report
    WHERE external_ref IS NULL OR external_ref NOT IN (SELECT external_ref FROM acc_winners)
    UNION ALL SELECT {_ACC_COLS} FROM acc_winners)"""


_CHARGEBACK_MERGE = f"""
cb_checked AS (
    SELECT *, CASE WHEN external_ref IS NULL THEN 'null_key'
                   WHEN NOT coalesce(chargeback IN ('TRUE', 'FALSE'), false) THEN 'bad_chargeback' END AS problem
    FROM chargeback_updates),
cb_top AS (SELECT *, max(received_at) OVER (PARTITION BY external_ref) AS top_at
           FROM cb_checked WHERE problem IS NULL),
cb_latest AS (SELECT DISTINCT {_CB_COLS} FROM cb_top WHERE received_at = top_at),
cb_winners AS (SELECT * FROM cb_latest WHERE external_ref IN (
               SELECT external_ref FROM cb_latest GROUP BY external_ref HAVING count(*) = 1)),
merged_chargebacks AS (
    SELECT {_CB_COLS} FROM chargeback_report
    WHERE external_ref IS NULL OR external_ref NOT IN (SELECT external_ref FROM cb_winners)
    UNION ALL SELECT {_CB_COLS} FROM cb_winners)"""

MERGE_ACCEPTANCE_UPDATES = "WITH " + _acceptance_merge().strip() + f"\nSELECT {_ACC_COLS} FROM merged_acceptance"
MERGE_CHARGEBACK_UPDATES = "WITH " + _CHARGEBACK_MERGE.strip() + f"\nSELECT {_CB_COLS} FROM merged_chargebacks"
ACCEPTANCE_AS_OF = ("WITH " + _acceptance_merge("received_at <= TIMESTAMP '2019-03-31 23:59:59'").strip()
                    + f"\nSELECT {_ACC_COLS} FROM merged_acceptance")

RESTATED_TRANSACTIONS = "WITH " + _acceptance_merge().strip() + """
, base_states AS (
    SELECT external_ref, coalesce(list_sort(list_distinct(list(state) FILTER (WHERE state IS NOT NULL))),
        CAST([] AS VARCHAR[])) AS base_states
    FROM acceptance_report WHERE external_ref IN (SELECT external_ref FROM acc_winners) GROUP BY external_ref)
SELECT b.external_ref, b.base_states, w.state AS new_state, w.received_at, w.delivery_id
FROM base_states b JOIN acc_winners w ON b.external_ref = w.external_ref
WHERE NOT list_contains(b.base_states, w.state)"""

DELIVERY_SUMMARY = "WITH acceptance_updates__source AS (SELECT * FROM acceptance_updates),\n" + \
    ACCEPTANCE_CHECKED.strip() + """
, known AS (SELECT DISTINCT external_ref FROM acceptance_report WHERE external_ref IS NOT NULL)
SELECT delivery_id, max(received_at) AS received_at, count(*) AS rows,
    count(*) FILTER (WHERE problem IS NOT NULL) AS bad_rows,
    count(*) FILTER (WHERE problem IS NULL AND k.external_ref IS NULL) AS new_rows,
    count(*) FILTER (WHERE problem IS NULL AND k.external_ref IS NOT NULL) AS restatement_rows,
    CAST(max(CASE WHEN problem IS NULL THEN date_diff('day',
        CAST(TRY_CAST(regexp_replace(date_time, '(Z|[+-][0-9]{2}:?[0-9]{2})$', '') AS TIMESTAMP) AS DATE),
        CAST(received_at AS DATE)) END) AS INTEGER) AS max_lag_days
FROM acc_checked u LEFT JOIN known k ON u.external_ref = k.external_ref
GROUP BY delivery_id"""

CHARGEBACK_REVERSALS = """
WITH good AS (SELECT * FROM chargeback_updates WHERE external_ref IS NOT NULL AND chargeback IN ('TRUE', 'FALSE')),
latest AS (SELECT external_ref, CASE WHEN count(DISTINCT chargeback) = 1 THEN min(chargeback) END AS final_chargeback
           FROM (SELECT *, max(received_at) OVER (PARTITION BY external_ref) AS top_at FROM good)
           WHERE received_at = top_at GROUP BY external_ref)
SELECT g.external_ref, count(*) AS notices, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
    any_value(l.final_chargeback) AS final_chargeback
FROM good g JOIN latest l ON g.external_ref = l.external_ref
GROUP BY g.external_ref
HAVING count(*) FILTER (WHERE chargeback = 'TRUE') > 0 AND count(*) FILTER (WHERE chargeback = 'FALSE') > 0"""

STREAM_CHARGEBACK_STATUS = """
WITH good AS (SELECT * FROM chargeback_updates WHERE external_ref IS NOT NULL AND chargeback IN ('TRUE', 'FALSE')),
latest AS (SELECT external_ref, max(received_at) AS received_at,
               CASE WHEN count(DISTINCT chargeback) = 1 THEN min(chargeback) END AS chargeback
           FROM (SELECT *, max(received_at) OVER (PARTITION BY external_ref) AS top_at FROM good)
           WHERE received_at = top_at GROUP BY external_ref)
SELECT external_ref, received_at, chargeback, coalesce(chargeback = 'TRUE', false) AS is_chargeback FROM latest"""

STREAM_INGEST_ACCEPTANCE_UPDATES = "WITH acceptance_updates__source AS (SELECT * FROM acceptance_updates),\n" + \
    ACCEPTANCE_CHECKED.strip() + f"\nSELECT {_ACC_COLS}, delivery_id, received_at FROM acc_checked WHERE problem IS NULL"

STREAM_DAILY_COUNTS = _with("""
SELECT transaction_date, count(*) AS total_transactions,
    count(*) FILTER (WHERE state = 'ACCEPTED') AS accepted_transactions,
    count(*) FILTER (WHERE state = 'DECLINED') AS declined_transactions
FROM stage_acceptance GROUP BY transaction_date""")

STREAM_DECLINED_ALERTS = _with("""
SELECT country, currency, count(*) FILTER (WHERE state = 'DECLINED') AS declined_transactions,
    coalesce(sum(amount_usd) FILTER (WHERE state = 'DECLINED'), 0.0) AS declined_amount_usd,
    coalesce(sum(amount_usd) FILTER (WHERE state = 'DECLINED'), 0.0) > 25000000 AS over_threshold
FROM stage_acceptance GROUP BY country, currency""")

LOAD_RAW_REPORTS = """
SELECT 'acceptance_report' AS report, count(*) AS rows_loaded, CAST(11 AS BIGINT) AS columns_loaded FROM acceptance_report
UNION ALL SELECT 'chargeback_report', count(*), CAST(4 AS BIGINT) FROM chargeback_report"""

BUILD_ALL_MODELS = _with("""
SELECT 'stage_acceptance' AS model, count(*) AS rows FROM acceptance_report
UNION ALL SELECT 'stage_chargebacks', count(*) FROM chargeback_report
UNION ALL SELECT 'payment_transactions', count(*) FROM payment_transactions
UNION ALL SELECT 'daily_metrics', count(*) FROM daily_metrics
UNION ALL SELECT 'country_metrics', count(*) FROM country_metrics
UNION ALL SELECT 'payment_summary', count(*) FROM payment_summary""")

INCREMENTAL_REFRESH = ("WITH " + _acceptance_merge().strip() + ",\n" + _CHARGEBACK_MERGE.strip() + ",\n"
                       + _staged("merged_acceptance", "merged_chargebacks")
                       + "\nSELECT * FROM daily_metrics")

PROCESSOR_COMPARISON = _with("""
SELECT source, currency, count(*) AS total_transactions, count(*) FILTER (WHERE is_accepted) AS accepted_transactions,
    count(*) FILTER (WHERE is_chargeback) AS chargeback_transactions, sum(net_revenue_usd) AS net_revenue_usd,
    count(*) FILTER (WHERE is_accepted) / count(*) * 100 AS acceptance_rate_pct,
    count(*) FILTER (WHERE is_chargeback) / NULLIF(count(*) FILTER (WHERE is_accepted), 0) * 100 AS chargeback_rate_pct
FROM payment_transactions GROUP BY source, currency""")

WEEKLY_COUNTRY_METRICS = _with("""
SELECT CAST(date_trunc('week', transaction_date) AS DATE) AS week_start, country, currency,
    count(*) AS total_transactions, count(*) FILTER (WHERE is_accepted) AS accepted_transactions,
    count(*) FILTER (WHERE is_chargeback) AS chargeback_transactions, sum(net_revenue_usd) AS net_revenue_usd,
    count(*) FILTER (WHERE is_accepted) / count(*) * 100 AS acceptance_rate_pct,
    count(*) FILTER (WHERE is_chargeback) / NULLIF(count(*) FILTER (WHERE is_accepted), 0) * 100 AS chargeback_rate_pct
FROM payment_transactions GROUP BY 1, 2, 3""")

CHARGEBACK_LATENCY = _with("""
, first_true AS (
    SELECT external_ref, min(received_at) AS first_notice_at FROM chargeback_updates
    WHERE external_ref IS NOT NULL AND chargeback = 'TRUE' GROUP BY external_ref),
lat AS (
    SELECT a.country, date_diff('day', a.transaction_date, CAST(f.first_notice_at AS DATE)) AS days
    FROM stage_acceptance a JOIN first_true f ON a.external_ref = f.external_ref
    WHERE a.transaction_date IS NOT NULL)
SELECT country, count(*) AS charged_back_transactions, avg(days) AS avg_days_to_notice,
    CAST(min(days) AS INTEGER) AS min_days_to_notice, CAST(max(days) AS INTEGER) AS max_days_to_notice
FROM lat GROUP BY country""")


def _clean(column: str) -> str:
    return f"translate(trim({column}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


_CLEAN_PAYMENTS = f"""
clean_versions AS (
    SELECT DISTINCT {", ".join(f"{_clean(c)} AS {c}" for c in ("external_ref", "source", "state", "country", "currency"))},
        date_time, amount, rates FROM acceptance_report WHERE external_ref IS NOT NULL),
clean_typed AS (
    SELECT external_ref, source, state, country, currency,
        TRY_CAST(regexp_replace(date_time, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', '') AS TIMESTAMP) AS transaction_timestamp,
        TRY_CAST(amount AS DECIMAL(18,2)) AS amount,
        CAST(NULLIF(TRY_CAST(json_extract_string(rates, '$."' || currency || '"') AS DECIMAL(18,3)), 0) AS DOUBLE) AS own_rate
    FROM clean_versions QUALIFY count(*) OVER (PARTITION BY external_ref) = 1),
clean_status AS (
    SELECT {_clean("external_ref")} AS external_ref, bool_or(coalesce({_clean("chargeback")} = 'TRUE', false)) AS is_chargeback
    FROM chargeback_report GROUP BY 1),
clean_rates AS (
    SELECT currency, CAST(transaction_timestamp AS DATE) AS day, median(own_rate) AS usual_rate FROM clean_typed GROUP BY 1, 2),
clean_priced AS (
    SELECT p.*, s.is_chargeback, CASE WHEN p.currency = 'USD' THEN CAST(amount AS DOUBLE)
        ELSE CAST(amount AS DOUBLE) / coalesce(own_rate, usual_rate) END AS amount_usd
    FROM clean_typed p LEFT JOIN clean_status s ON p.external_ref = s.external_ref
    LEFT JOIN clean_rates r ON p.currency = r.currency AND CAST(p.transaction_timestamp AS DATE) = r.day),
clean_payments AS (
    SELECT *, CASE WHEN state = 'ACCEPTED' AND is_chargeback IS NOT TRUE THEN amount_usd ELSE 0.0 END AS net_revenue_usd FROM clean_priced)"""

CLEAN_TRANSACTIONS = "WITH " + _CLEAN_PAYMENTS.strip() + """
SELECT external_ref, source, transaction_timestamp, state, country, currency, amount, amount_usd, is_chargeback, net_revenue_usd
FROM clean_payments"""

CURRENCY_EFFECT_ON_REVENUE = "WITH " + _CLEAN_PAYMENTS.strip() + """
, months AS (
    SELECT CAST(date_trunc('month', transaction_timestamp) AS DATE) AS month, currency,
        CAST(coalesce(sum(amount) FILTER (WHERE state = 'ACCEPTED' AND is_chargeback IS NOT TRUE), 0) AS DOUBLE) AS l,
        CASE WHEN currency = 'USD' THEN 1.0 ELSE median(own_rate) END AS r
    FROM clean_payments WHERE transaction_timestamp IS NOT NULL AND currency IS NOT NULL GROUP BY 1, 2),
pairs AS (
    SELECT coalesce(b.month, CAST(a.month + INTERVAL 1 MONTH AS DATE)) AS month_start, coalesce(b.currency, a.currency) AS currency,
        coalesce(a.l, 0) AS l0, coalesce(b.l, 0) AS l1, coalesce(a.r, b.r) AS r0, coalesce(b.r, a.r) AS r1
    FROM months a FULL JOIN months b ON a.month + INTERVAL 1 MONTH = b.month AND a.currency = b.currency)
SELECT month_start, currency, round(l0 / r0, 2) AS previous_usd, round(l1 / r1, 2) AS current_usd,
    round((l1 - l0) / r0, 2) AS sales_effect_usd, round(l1 / r1 - l1 / r0, 2) AS rate_effect_usd
FROM pairs WHERE r0 IS NOT NULL AND month_start IN (SELECT month FROM months)
    AND CAST(month_start - INTERVAL 1 MONTH AS DATE) IN (SELECT month FROM months)"""


def _net_by(acceptance: str, chargebacks: str, columns: str) -> str:
    return (f"(WITH {_staged(acceptance, chargebacks)} SELECT {columns}, coalesce(sum(net_revenue_usd), 0) AS net "
            "FROM payment_transactions GROUP BY ALL)")


_LATE = "external_ref IS NOT NULL AND external_ref NOT IN (SELECT external_ref FROM acceptance_report WHERE external_ref IS NOT NULL)"
RESTATEMENT_BRIDGE = f"""
WITH {_acceptance_merge().strip()}, {_CHARGEBACK_MERGE.strip()},
parts AS (
    SELECT transaction_date, 1 AS part, net FROM {_net_by("acceptance_report", "chargeback_report", "transaction_date")}
    UNION ALL SELECT transaction_date, 2, net FROM {_net_by("acceptance_report", "merged_chargebacks", "transaction_date")}
    UNION ALL SELECT transaction_date, CASE WHEN late THEN 4 ELSE 3 END, net
    FROM {_net_by("merged_acceptance", "merged_chargebacks", f"transaction_date, {_LATE} AS late")}),
sums AS (
    SELECT transaction_date, {", ".join(f"coalesce(sum(net) FILTER (WHERE part = {k}), 0) AS n{k}" for k in (1, 2, 3, 4))}
    FROM parts GROUP BY transaction_date)
SELECT transaction_date, round(n1, 2) AS reported_net_usd, round(n2 - n1, 2) AS chargeback_change_usd,
    round(n3 - n2, 2) AS restated_change_usd, round(n4, 2) AS late_transactions_usd, round(n3 + n4, 2) AS current_net_usd
FROM sums"""

ACCEPTANCE_RATE_ANOMALIES = _with("""
, days AS (
    SELECT country, transaction_date, count(*) AS n, count(*) FILTER (WHERE state = 'ACCEPTED') AS a
    FROM stage_acceptance WHERE transaction_date IS NOT NULL GROUP BY ALL),
beside AS (
    SELECT d.country, d.transaction_date, d.n, d.a, CAST(sum(b.n) AS BIGINT) AS bn, CAST(sum(b.a) AS BIGINT) AS ba
    FROM days d JOIN days b ON d.country IS NOT DISTINCT FROM b.country
        AND b.transaction_date BETWEEN d.transaction_date - INTERVAL 28 DAY AND d.transaction_date - INTERVAL 1 DAY GROUP BY ALL),
scored AS (
    SELECT *, (a + ba) / (n + bn) AS q, round(CASE WHEN q > 0 AND q < 1 THEN (a / n - ba / bn) / sqrt(q * (1 - q) * (1 / n + 1 / bn)) END, 6) AS z
    FROM beside)
SELECT country, transaction_date, n AS transactions, a AS accepted, bn AS baseline_transactions, ba AS baseline_accepted,
    z AS z_score, coalesce(abs(z) >= 3, false) AS is_anomaly FROM scored""")

ACCEPTANCE_CHANGE_DRIVERS = _with("""
, pairs AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS m, country, currency, count(*) AS n, count(*) FILTER (WHERE is_accepted) AS a
    FROM payment_transactions WHERE transaction_date IS NOT NULL GROUP BY ALL),
rated AS (
    SELECT m, country, currency, n / sum(n) OVER (PARTITION BY m) AS s, a / n * 100 AS r, sum(a) OVER (PARTITION BY m) / sum(n) OVER (PARTITION BY m) * 100 AS total
    FROM pairs),
compared AS (
    SELECT coalesce(y.m, CAST(x.m + INTERVAL 1 MONTH AS DATE)) AS month_start, coalesce(y.country, x.country) AS country, coalesce(y.currency, x.currency) AS currency,
        coalesce(x.s, 0) AS s0, coalesce(y.s, 0) AS s1, coalesce(x.r, y.r) AS r0, y.r AS r1
    FROM rated x FULL JOIN rated y ON x.m + INTERVAL 1 MONTH = y.m AND x.country IS NOT DISTINCT FROM y.country AND x.currency IS NOT DISTINCT FROM y.currency),
totals AS (SELECT DISTINCT m, total FROM rated)
SELECT month_start, country, currency, round((s1 - s0) * (r0 - t.total), 6) AS mix_effect, round(coalesce(s1 * (r1 - r0), 0), 6) AS rate_effect
FROM compared JOIN totals t ON t.m + INTERVAL 1 MONTH = month_start WHERE month_start IN (SELECT m FROM totals)""")

MISSING_CHARGEBACK_CAUSES = _with(f"""
, spelled AS (SELECT {_clean("external_ref")} AS k, min(external_ref) AS matched FROM chargeback_report WHERE external_ref IS NOT NULL GROUP BY 1),
late AS (SELECT DISTINCT external_ref FROM chargeback_updates WHERE chargeback IN ('TRUE', 'FALSE'))
SELECT t.external_ref, transaction_date, source, country, state,
    CASE WHEN t.external_ref IS NULL THEN 'null_key' WHEN matched IS NOT NULL THEN 'respelled_key'
         WHEN l.external_ref IS NOT NULL THEN 'late_notice' ELSE 'no_record' END AS cause, matched AS matched_ref
FROM payment_transactions t LEFT JOIN spelled ON {_clean("t.external_ref")} = k LEFT JOIN late l ON t.external_ref = l.external_ref
WHERE is_missing_chargeback_data""")

OUTLIER_AMOUNTS = _with(f"""
, logs AS (SELECT *, {_clean("currency")} AS g, ln(CAST(amount AS DOUBLE)) AS v FROM stage_acceptance WHERE amount > 0 AND currency IS NOT NULL),
middles AS (SELECT g, median(v) AS m, count(*) AS n FROM logs GROUP BY g),
spreads AS (SELECT g, any_value(m) AS m, 1.4826 * median(abs(v - m)) AS s FROM logs JOIN middles USING (g) WHERE n >= 30 GROUP BY g)
SELECT external_ref, transaction_date, country, currency, state, amount, amount_usd, exp(m) AS usual_amount, round((v - m) / s, 6) AS deviation
FROM logs JOIN spreads USING (g) WHERE s > 0 AND abs(v - m) > 4 * s""")

STREAM_DISPUTE_CASES = _with("""
, paid AS (
    SELECT external_ref, transaction_date, country, currency, amount FROM stage_acceptance WHERE state = 'ACCEPTED' AND external_ref IS NOT NULL),
opened AS (SELECT external_ref, min(received_at) AS opened_at FROM chargeback_updates WHERE chargeback = 'TRUE' GROUP BY external_ref),
final AS (
    SELECT external_ref, bool_and(chargeback = 'FALSE') AS closed FROM (
        SELECT *, max(received_at) OVER (PARTITION BY external_ref) AS top_at FROM chargeback_updates WHERE chargeback IN ('TRUE', 'FALSE'))
    WHERE received_at = top_at GROUP BY external_ref)
SELECT p.external_ref, any_value(opened_at) AS opened_at,
    """ + ", ".join(f"CASE WHEN min({c}) = max({c}) AND count({c}) = count(*) THEN min({c}) END AS {c}"
                          for c in ("transaction_date", "country", "currency", "amount")) + """,
    NOT any_value(closed) AS is_open
FROM paid p JOIN opened o ON p.external_ref = o.external_ref JOIN final f ON p.external_ref = f.external_ref GROUP BY p.external_ref""")
