"""DuckDB statements that state what the batch jobs return, used to test them.

Each statement runs over the record tables registered as DuckDB views under
their table names (``metric_records``, ``cpu_records``, ``plugin_records``,
``interface_baselines``, ``host_baselines``). They decode the payloads
independently of Spark: DuckDB reads every JSON decimal as a double, so the
literal text of a number is taken from the payload itself, after DuckDB has
checked that the payload is a JSON object and the field a number.
"""

from __future__ import annotations

# Plain number after trimming: optional sign, digits with an optional dot and
# digits, or a dot and digits.
_WHOLE = r"\s*[+-]?(\d+\.?\d*|\.\d*)\s*"
_WHOLE_PARTS = r"^\s*([+-]?)(\d*)(?:\.\d*)?\s*$"


def _lenient(literal: str) -> str:
    return (
        f"CASE WHEN {literal} IS NOT NULL AND NOT regexp_matches({literal}, '[eE]')"
        f" AND regexp_full_match({literal}, '{_WHOLE}')"
        f" THEN TRY_CAST(regexp_replace({literal}, '{_WHOLE_PARTS}', '\\10\\2') AS BIGINT) END"
    )


def _metric_samples(name: str, field: str, pattern: str, column: str) -> str:
    literal = (
        f"CASE WHEN ok AND json_type(txt, '$.\"{field}\"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
        f" THEN regexp_extract(txt, '\"{field}\"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1)"
        f" WHEN ok AND json_type(txt, '$.\"{field}\"') = 'VARCHAR'"
        f" THEN json_extract_string(txt, '$.\"{field}\"') END"
    )
    return f"""{name} AS (
  SELECT topic, "partition", "offset", appended,
         CASE WHEN millis BETWEEN -62135596800000 AND 253402300799999
              THEN make_timestamp(millis * 1000) END AS event_time,
         {_lenient('literal')} AS {column},
         interface
  FROM (
    SELECT topic, "partition", "offset", appended,
           CASE WHEN ok AND json_type(txt, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(txt, '$.timestamp') AS BIGINT) END AS millis,
           {literal} AS literal,
           CASE WHEN ok AND json_type(txt, '$.interface') = 'VARCHAR'
                THEN json_extract_string(txt, '$.interface') END AS interface
    FROM (
      SELECT topic, "partition", "offset", "timestamp" AS appended,
             CASE WHEN coalesce(json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT', false) THEN txt END AS txt,
             coalesce(json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT', false) AS ok
      FROM (SELECT *, decode(value) AS txt FROM metric_records)
      WHERE regexp_full_match(topic, '{pattern}')
    )
  )
)"""


PACKET_SAMPLES_CTE = _metric_samples("packet_samples", "pkts", "ifpkts.*", "pkts")
BYTE_SAMPLES_CTE = _metric_samples("byte_samples", "rx-bytes", "ifbytes.*", "rx_bytes")

CPU_SAMPLES_CTE = r"""cpu_samples AS (
  SELECT topic, "partition", "offset",
         CASE WHEN time_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   AND TRY_CAST(time_text AS DOUBLE) BETWEEN -62135596800 AND 253402300799
              THEN make_timestamp(CAST(round(TRY_CAST(time_text AS DECIMAL(38, 9)) * 1000000) AS BIGINT))
              WHEN time_kind = 'VARCHAR'
                   AND regexp_full_match(time_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
              THEN CAST(timezone('UTC', CAST(
                     regexp_replace(time_text, '^(\d{4}-\d{2}-\d{2})[T ](.*?)(Z)?$', '\1 \2') ||
                     CASE WHEN regexp_matches(time_text, '[+-]\d{2}:\d{2}$') THEN '' ELSE '+00:00' END
                   AS TIMESTAMPTZ)) AS TIMESTAMP)
         END AS created_at,
         CASE WHEN usage_kind IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(usage_text AS INTEGER) END AS usage,
         source_computer
  FROM (
    SELECT topic, "partition", "offset",
           CASE WHEN ok THEN json_type(txt, '$.created_at') END AS time_kind,
           CASE WHEN ok THEN json_extract_string(txt, '$.created_at') END AS time_text,
           CASE WHEN ok THEN json_type(txt, '$.usage') END AS usage_kind,
           CASE WHEN ok THEN json_extract_string(txt, '$.usage') END AS usage_text,
           CASE WHEN ok AND json_type(txt, '$.source_computer') = 'VARCHAR'
                THEN json_extract_string(txt, '$.source_computer') END AS source_computer
    FROM (
      SELECT topic, "partition", "offset",
             CASE WHEN coalesce(json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT', false) THEN txt END AS txt,
             coalesce(json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT', false) AS ok
      FROM (SELECT *, decode(value) AS txt FROM cpu_records)
      WHERE regexp_full_match(topic, 'hostcpu.*')
    )
  )
)"""


def _alert_value(time_key: str, time_col: str, metric_key: str, metric_col: str,
                 source_col: str) -> str:
    return (
        "'{' || array_to_string(list_filter(["
        f"CASE WHEN {time_col} IS NOT NULL THEN '\"{time_key}\":\"' || "
        f"strftime({time_col}, '%Y-%m-%dT%H:%M:%S.%g') || 'Z\"' END, "
        f"CASE WHEN {metric_col} IS NOT NULL THEN '\"{metric_key}\":' || CAST({metric_col} AS VARCHAR) END, "
        f"CASE WHEN {source_col} IS NOT NULL THEN '\"{source_col}\":' || to_json({source_col}) END"
        "], lambda x: x IS NOT NULL), ',') || '}'"
    )


def _pooled_scores(samples: str, metric: str) -> str:
    return f"""valid AS (SELECT * FROM {samples} WHERE {metric} IS NOT NULL),
  med AS (SELECT quantile_cont({metric}, 0.5) AS median FROM valid),
  stats AS (SELECT median, quantile_cont(abs({metric} - median), 0.5) AS mad FROM valid, med GROUP BY median),
  scored AS (
    SELECT valid.*, median, mad, abs({metric} - median) AS deviation,
           abs({metric} - median) / nullif(CAST(1.4826 AS DOUBLE) * mad, 0) AS score
    FROM valid, stats
  )"""


GLOBAL_MEDIAN_SQL = f"""WITH {PACKET_SAMPLES_CTE}
SELECT count(pkts) AS samples, quantile_cont(pkts, 0.5) AS median FROM packet_samples"""

GLOBAL_MAD_SQL = f"""WITH {PACKET_SAMPLES_CTE},
  med AS (SELECT count(pkts) AS samples, quantile_cont(pkts, 0.5) AS median FROM packet_samples)
SELECT samples, median, (SELECT quantile_cont(abs(pkts - median), 0.5) FROM packet_samples) AS mad FROM med"""

PARSE_PACKET_SAMPLES_SQL = f"""WITH {PACKET_SAMPLES_CTE}
SELECT topic, "partition", "offset", event_time, pkts, interface FROM packet_samples"""

PARSE_CPU_SAMPLES_SQL = f"""WITH {CPU_SAMPLES_CTE}
SELECT topic, "partition", "offset", created_at, usage, source_computer FROM cpu_samples"""

ROBUST_SCORES_SQL = f"""WITH {PACKET_SAMPLES_CTE},
  {_pooled_scores('packet_samples', 'pkts')}
SELECT topic, "partition", "offset", pkts, interface, median, deviation, mad, score FROM scored"""

PACKET_OUTLIER_ALERTS_SQL = f"""WITH {PACKET_SAMPLES_CTE},
  {_pooled_scores('packet_samples', 'pkts')}
SELECT topic, "partition", "offset", event_time, pkts, interface, score,
       {_alert_value('timestamp', 'event_time', 'pkts', 'pkts', 'interface')} AS value
FROM scored WHERE score >= 3.12"""

BYTE_OUTLIER_ALERTS_SQL = f"""WITH {BYTE_SAMPLES_CTE},
  {_pooled_scores('byte_samples', 'rx_bytes')}
SELECT topic, "partition", "offset", event_time, rx_bytes, interface, score,
       {_alert_value('timestamp', 'event_time', 'rx-bytes', 'rx_bytes', 'interface')} AS value
FROM scored WHERE score >= 3.12"""

CPU_OUTLIER_ALERTS_SQL = f"""WITH {CPU_SAMPLES_CTE},
  {_pooled_scores('cpu_samples', 'usage')}
SELECT topic, "partition", "offset", created_at, usage, source_computer, score,
       {_alert_value('created_at', 'created_at', 'usage', 'usage', 'source_computer')} AS value
FROM scored WHERE score >= 3.2"""

THRESHOLD_SWEEP_SQL = f"""WITH {PACKET_SAMPLES_CTE},
  {_pooled_scores('packet_samples', 'pkts')},
  thresholds AS (SELECT unnest([3.0, 3.12, 3.2, 3.5]) AS threshold)
SELECT CAST(threshold AS DOUBLE) AS threshold,
       count(*) FILTER (WHERE score >= threshold) AS alerts,
       count(*) FILTER (WHERE deviation >= threshold * mad AND mad > 0) AS k_mad_rows
FROM thresholds, scored GROUP BY threshold"""

EXCESS_OVER_MEDIAN_SQL = f"""WITH {PACKET_SAMPLES_CTE},
  valid AS (SELECT * FROM packet_samples WHERE pkts IS NOT NULL),
  med AS (SELECT quantile_cont(pkts, 0.5) AS median FROM valid)
SELECT topic, "partition", "offset", pkts, interface, median, pkts - median AS excess
FROM valid, med WHERE pkts - median >= 3.12"""

SOURCE_MEDIAN_MAD_SQL = f"""WITH {PACKET_SAMPLES_CTE},
  valid AS (SELECT * FROM packet_samples WHERE pkts IS NOT NULL AND interface IS NOT NULL),
  med AS (SELECT interface, count(*) AS samples, quantile_cont(pkts, 0.5) AS median FROM valid GROUP BY interface)
SELECT med.interface, samples, median, quantile_cont(abs(pkts - median), 0.5) AS mad
FROM valid JOIN med USING (interface) GROUP BY med.interface, samples, median"""

SOURCE_OUTLIER_ALERTS_SQL = f"""WITH {PACKET_SAMPLES_CTE},
  valid AS (SELECT * FROM packet_samples WHERE pkts IS NOT NULL AND interface IS NOT NULL),
  med AS (SELECT interface, quantile_cont(pkts, 0.5) AS median FROM valid GROUP BY interface),
  stats AS (SELECT interface, median, quantile_cont(abs(pkts - median), 0.5) AS mad
            FROM valid JOIN med USING (interface) GROUP BY interface, median),
  scored AS (SELECT valid.*, median, mad, abs(pkts - median) / nullif(CAST(1.4826 AS DOUBLE) * mad, 0) AS score
             FROM valid JOIN stats USING (interface))
SELECT topic, "partition", "offset", event_time, pkts, interface, median, mad, score,
       {_alert_value('timestamp', 'event_time', 'pkts', 'pkts', 'interface')} AS value
FROM scored WHERE score >= 3.12"""

SAMPLE_TIME_WINDOWS_SQL = f"""WITH {PACKET_SAMPLES_CTE},
  w AS (SELECT epoch_us(event_time) // 300000000 * 300000000 AS start_us FROM packet_samples WHERE event_time IS NOT NULL)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 300000000) AS window_end,
       count(*) AS samples
FROM w GROUP BY start_us"""

TUMBLING_COUNT_SQL = f"""WITH {CPU_SAMPLES_CTE},
  w AS (SELECT epoch_us(created_at) // 300000000 * 300000000 AS start_us FROM cpu_samples WHERE created_at IS NOT NULL)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 300000000) AS window_end,
       count(*) AS samples
FROM w GROUP BY start_us"""

SLIDING_MEDIAN_SQL = f"""WITH {CPU_SAMPLES_CTE},
  valid AS (SELECT * FROM cpu_samples
            WHERE created_at IS NOT NULL AND usage IS NOT NULL AND source_computer IS NOT NULL),
  pairs AS (
    SELECT source_computer, usage, epoch_us(created_at) // 60000000 * 60000000 - k * 60000000 AS start_us
    FROM valid, (SELECT unnest([0, 1]) AS k)
  )
SELECT source_computer, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 120000000) AS window_end,
       count(*) AS samples, quantile_cont(usage, 0.5) AS median
FROM pairs GROUP BY source_computer, start_us"""

HOST_BASELINE_LEVELS_SQL = """SELECT name, plugin, CAST(base AS INTEGER) AS base
FROM host_baselines UNPIVOT INCLUDE NULLS (base FOR plugin IN (cpu, ram, disk))"""

CURRENT_INTERFACE_BASELINES_SQL = r"""WITH named AS (
  SELECT regexp_replace(name, '^\s+|\s+$', '', 'g') AS name, base, edited_at
  FROM interface_baselines WHERE name IS NOT NULL AND regexp_replace(name, '^\s+|\s+$', '', 'g') <> ''
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY edited_at DESC, base DESC NULLS LAST) AS rn
  FROM named
),
versions AS (SELECT name, count(*) AS versions FROM (SELECT DISTINCT name, base, edited_at FROM named) GROUP BY name)
SELECT ranked.name, base, edited_at, versions FROM ranked JOIN versions USING (name) WHERE rn = 1"""

REDELIVERY_COUNTS_SQL = """WITH all_records AS (
  SELECT * FROM metric_records UNION ALL SELECT * FROM cpu_records UNION ALL SELECT * FROM plugin_records
),
volume AS (SELECT topic, count(*) AS rows, count(DISTINCT ("partition", "offset")) AS records FROM all_records GROUP BY topic),
per_payload AS (
  SELECT topic, value, count(DISTINCT ("partition", "offset")) AS offsets
  FROM all_records WHERE value IS NOT NULL GROUP BY topic, value
),
payloads AS (SELECT topic, count(*) AS payloads, count(*) FILTER (WHERE offsets >= 2) AS repeated_payloads
             FROM per_payload GROUP BY topic)
SELECT volume.topic, rows, records, coalesce(payloads, 0) AS payloads,
       coalesce(repeated_payloads, 0) AS repeated_payloads
FROM volume LEFT JOIN payloads USING (topic)"""

TOPIC_SUBSCRIPTION_SQL = """SELECT * FROM (
  SELECT * FROM metric_records UNION ALL SELECT * FROM cpu_records UNION ALL SELECT * FROM plugin_records
) WHERE regexp_full_match(topic, 'ifpkts.*')"""

PLUGIN_SAMPLES_CTE = r"""plugin_samples AS (
  SELECT topic, "partition", "offset", CAST(pos - 1 AS INTEGER) AS pos,
         CASE WHEN json_type(e, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                   AND TRY_CAST(json_extract_string(e, '$.timestamp') AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
              THEN make_timestamp(TRY_CAST(json_extract_string(e, '$.timestamp') AS BIGINT) * 1000) END AS event_time,
         CASE WHEN json_type(e, '$.interface') = 'VARCHAR' THEN json_extract_string(e, '$.interface') END AS interface,
         CASE WHEN json_type(e, '$.plugin') = 'VARCHAR' THEN json_extract_string(e, '$.plugin') END AS plugin,
         CASE WHEN json_type(e, '$.values') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(e, '$.values') AS BIGINT) END AS "values"
  FROM (
    SELECT topic, "partition", "offset", unnest(elems) AS e, generate_subscripts(elems, 1) AS pos
    FROM (
      SELECT topic, "partition", "offset",
             CASE WHEN kind = 'OBJECT' THEN [CAST(txt AS JSON)]
                  WHEN kind = 'ARRAY' THEN CAST(json_extract(txt, '$[*]') AS JSON[]) END AS elems
      FROM (
        SELECT topic, "partition", "offset", txt, json_type(CASE WHEN json_valid(txt) THEN txt END) AS kind
        FROM (SELECT *, decode(value) AS txt FROM plugin_records WHERE topic = 'input')
      )
    )
    WHERE elems IS NOT NULL AND list_bool_and(list_transform(elems, lambda x: json_type(x) = 'OBJECT'))
  )
)"""

_CURRENT_LEVELS_CTE = r"""named AS (
  SELECT regexp_replace(name, '^\s+|\s+$', '', 'g') AS name, base, edited_at
  FROM interface_baselines WHERE name IS NOT NULL AND regexp_replace(name, '^\s+|\s+$', '', 'g') <> ''
),
current_levels AS (
  SELECT name, base FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY edited_at DESC, base DESC NULLS LAST) AS rn FROM named
  ) WHERE rn = 1
)"""

PARSE_PLUGIN_SAMPLES_SQL = f"""WITH {PLUGIN_SAMPLES_CTE}
SELECT topic, "partition", "offset", pos, event_time, interface, plugin, "values" FROM plugin_samples"""

PLUGIN_OUTLIER_ALERTS_SQL = f"""WITH {PLUGIN_SAMPLES_CTE},
  valid AS (SELECT * FROM plugin_samples WHERE "values" IS NOT NULL AND interface IS NOT NULL AND plugin IS NOT NULL),
  med AS (SELECT interface, plugin, quantile_cont("values", 0.5) AS median FROM valid GROUP BY ALL),
  stats AS (SELECT interface, plugin, median, quantile_cont(abs("values" - median), 0.5) AS mad
            FROM valid JOIN med USING (interface, plugin) GROUP BY ALL),
  scored AS (SELECT valid.*, median, mad, abs("values" - median) / nullif(CAST(1.4826 AS DOUBLE) * mad, 0) AS score
             FROM valid JOIN stats USING (interface, plugin))
SELECT topic, "partition", "offset", pos, event_time, interface, plugin, "values", median, mad, score
FROM scored WHERE score >= 3.12"""

ENVELOPE_BASELINE_CHECK_SQL = f"""WITH {PLUGIN_SAMPLES_CTE},
  levels AS (SELECT name, plugin, base FROM host_baselines UNPIVOT INCLUDE NULLS (base FOR plugin IN (cpu, ram, disk))),
  agreed AS (SELECT name, plugin, CASE WHEN count(base) = count(*) AND min(base) = max(base) THEN min(base) END AS base
             FROM levels GROUP BY name, plugin)
SELECT s.topic, s."partition", s."offset", s.pos, s.event_time, s.interface, s.plugin, s."values",
       CAST(a.base AS INTEGER) AS base, s."values" - a.base AS excess
FROM plugin_samples s LEFT JOIN agreed a ON s.interface = a.name AND s.plugin = a.plugin"""

INTERFACE_BASELINE_LOOKUP_SQL = f"""WITH {PACKET_SAMPLES_CTE}, {_CURRENT_LEVELS_CTE}
SELECT s.topic, s."partition", s."offset", s.event_time, s.interface, s.pkts, c.base, s.pkts - c.base AS excess
FROM packet_samples s LEFT JOIN current_levels c ON regexp_replace(s.interface, '^\\s+|\\s+$', '', 'g') = c.name"""

CONFIGURED_VS_OBSERVED_BASELINE_SQL = f"""WITH {PACKET_SAMPLES_CTE}, {_CURRENT_LEVELS_CTE},
  observed AS (
    SELECT regexp_replace(interface, '^\\s+|\\s+$', '', 'g') AS interface, count(*) AS samples,
           quantile_cont(pkts, 0.5) AS observed_median
    FROM packet_samples WHERE pkts IS NOT NULL AND interface IS NOT NULL GROUP BY 1
  )
SELECT o.interface, samples, observed_median, c.base AS configured_base, observed_median - c.base AS difference
FROM observed o LEFT JOIN current_levels c ON o.interface = c.name"""

CPU_SOURCE_OUTLIER_ALERTS_SQL = f"""WITH {CPU_SAMPLES_CTE},
  valid AS (SELECT * FROM cpu_samples WHERE usage IS NOT NULL AND source_computer IS NOT NULL),
  med AS (SELECT source_computer, quantile_cont(usage, 0.5) AS median FROM valid GROUP BY ALL),
  stats AS (SELECT source_computer, median, quantile_cont(abs(usage - median), 0.5) AS mad
            FROM valid JOIN med USING (source_computer) GROUP BY ALL),
  scored AS (SELECT valid.*, median, mad, abs(usage - median) / nullif(CAST(1.4826 AS DOUBLE) * mad, 0) AS score
             FROM valid JOIN stats USING (source_computer))
SELECT topic, "partition", "offset", created_at, usage, source_computer, median, mad, score,
       {_alert_value('created_at', 'created_at', 'usage', 'usage', 'source_computer')} AS value
FROM scored WHERE score >= 3.2"""

SOURCE_K_MAD_OUTLIERS_SQL = f"""WITH {PACKET_SAMPLES_CTE},
  valid AS (SELECT * FROM packet_samples WHERE pkts IS NOT NULL AND interface IS NOT NULL),
  med AS (SELECT interface, quantile_cont(pkts, 0.5) AS median FROM valid GROUP BY ALL),
  stats AS (SELECT interface, median, quantile_cont(abs(pkts - median), 0.5) AS mad
            FROM valid JOIN med USING (interface) GROUP BY ALL)
SELECT topic, "partition", "offset", pkts, interface, median, mad, abs(pkts - median) AS deviation
FROM valid JOIN stats USING (interface) WHERE abs(pkts - median) >= 3 * mad AND mad > 0"""


def _window_pairs(samples: str, time: str, columns: str, where: str) -> str:
    return f"""pairs AS (
    SELECT {columns}, epoch_us({time}) // 60000000 * 60000000 - k * 60000000 AS start_us
    FROM (SELECT * FROM {samples} WHERE {where}), (SELECT unnest([0, 1]) AS k)
  )"""


def _window_outliers(samples: str, time: str, value: str, keys: str, columns: str, where: str) -> str:
    return f"""{_window_pairs(samples, time, columns, where)},
  med AS (SELECT {keys}, start_us, quantile_cont({value}, 0.5) AS median FROM pairs GROUP BY ALL),
  stats AS (SELECT {keys}, start_us, median, quantile_cont(abs({value} - median), 0.5) AS mad
            FROM pairs JOIN med USING ({keys}, start_us) GROUP BY ALL)"""


CPU_WINDOW_OUTLIERS_SQL = f"""WITH {CPU_SAMPLES_CTE},
  {_window_outliers('cpu_samples', 'created_at', 'usage', 'source_computer',
                    'topic, "partition", "offset", created_at, usage, source_computer',
                    'created_at IS NOT NULL AND usage IS NOT NULL AND source_computer IS NOT NULL')}
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 120000000) AS window_end,
       source_computer, topic, "partition", "offset", created_at, usage, median, mad
FROM pairs JOIN stats USING (source_computer, start_us)
WHERE abs(usage - median) >= 3 * mad AND mad > 0"""

PACKET_WINDOW_OUTLIERS_SQL = f"""WITH {PACKET_SAMPLES_CTE},
  {_window_outliers('packet_samples', 'event_time', 'pkts', 'interface',
                    'topic, "partition", "offset", event_time, pkts, interface',
                    'event_time IS NOT NULL AND pkts IS NOT NULL AND interface IS NOT NULL')}
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 120000000) AS window_end,
       interface, topic, "partition", "offset", event_time, pkts, median, mad
FROM pairs JOIN stats USING (interface, start_us)
WHERE abs(pkts - median) >= 3 * mad AND mad > 0"""

WINDOW_STDDEV_SQL = f"""WITH {CPU_SAMPLES_CTE},
  {_window_pairs('cpu_samples', 'created_at', 'usage, source_computer',
                 'created_at IS NOT NULL AND usage IS NOT NULL AND source_computer IS NOT NULL')}
SELECT source_computer, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 120000000) AS window_end,
       count(*) AS samples, stddev_samp(usage) AS stddev
FROM pairs GROUP BY source_computer, start_us"""

VOLATILE_SOURCES_SQL = f"""WITH {CPU_SAMPLES_CTE},
  {_window_pairs('cpu_samples', 'created_at', 'usage, source_computer',
                 'created_at IS NOT NULL AND usage IS NOT NULL AND source_computer IS NOT NULL')},
  spreads AS (SELECT source_computer, stddev_samp(usage) AS stddev FROM pairs GROUP BY source_computer, start_us)
SELECT source_computer, count(*) AS windows, stddev_samp(stddev) AS volatility
FROM spreads WHERE stddev IS NOT NULL GROUP BY source_computer HAVING stddev_samp(stddev) > 3.1"""

WINDOW_MEDIAN_DEVIATION_SQL = f"""WITH {CPU_SAMPLES_CTE},
  {_window_pairs('cpu_samples', 'created_at', 'topic, "partition", "offset", created_at, usage, source_computer',
                 'created_at IS NOT NULL AND usage IS NOT NULL')},
  med AS (SELECT start_us, quantile_cont(usage, 0.5) AS window_median FROM pairs GROUP BY start_us)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 120000000) AS window_end,
       topic, "partition", "offset", created_at, usage, source_computer, window_median,
       abs(usage - window_median) AS deviation
FROM pairs JOIN med USING (start_us)"""

LATE_SAMPLE_COUNTS_SQL = f"""WITH {PACKET_SAMPLES_CTE},
  timed AS (SELECT topic, (epoch_us(appended) - epoch_us(event_time)) / 1000000.0 AS delay
            FROM packet_samples WHERE event_time IS NOT NULL)
SELECT topic, count(*) AS samples, count(*) FILTER (WHERE delay > 300) AS late, max(delay) AS max_delay_seconds
FROM timed GROUP BY topic"""

ALERT_COUNTS_PER_WINDOW_SQL = f"""WITH {PACKET_SAMPLES_CTE},
  {_pooled_scores('packet_samples', 'pkts')},
  alerts AS (SELECT * FROM scored WHERE score >= 3.12 AND event_time IS NOT NULL)
SELECT interface, make_timestamp(epoch_us(event_time) // 300000000 * 300000000) AS window_start,
       make_timestamp(epoch_us(event_time) // 300000000 * 300000000 + 300000000) AS window_end,
       count(*) AS alerts, max(score) AS max_score
FROM alerts GROUP BY interface, epoch_us(event_time) // 300000000"""

SOURCE_ALERT_SUMMARY_SQL = f"""WITH {PACKET_SAMPLES_CTE},
  {_pooled_scores('packet_samples', 'pkts')},
  alerts AS (SELECT * FROM scored WHERE score >= 3.12)
SELECT interface, count(*) AS alerts, max(score) AS max_score, min(event_time) AS first_event,
       max(event_time) AS last_event, count(*) FILTER (WHERE pkts > median) AS spikes
FROM alerts GROUP BY interface"""

PAYLOAD_QUARANTINE_SQL = rf"""WITH classified AS (
  SELECT topic, "partition", "offset", value, txt,
         coalesce(json_valid(txt), false) AS valid,
         json_type(CASE WHEN json_valid(txt) THEN txt END) AS kind
  FROM (SELECT *, decode(value) AS txt FROM metric_records WHERE regexp_full_match(topic, 'ifpkts.*'))
),
with_literal AS (
  SELECT *,
         CASE WHEN kind = 'OBJECT' AND json_type(CASE WHEN kind = 'OBJECT' THEN txt END, '$.pkts') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN regexp_extract(txt, '"pkts"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
              WHEN kind = 'OBJECT' AND json_type(CASE WHEN kind = 'OBJECT' THEN txt END, '$.pkts') = 'VARCHAR'
              THEN json_extract_string(CASE WHEN kind = 'OBJECT' THEN txt END, '$.pkts') END AS literal
  FROM classified
)
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_payload'
            WHEN octet_length(value) = 0 THEN 'empty'
            WHEN NOT valid THEN 'not_json'
            WHEN kind <> 'OBJECT' THEN 'not_object'
            ELSE 'no_metric' END AS reason,
       txt AS payload
FROM with_literal
WHERE ({_lenient('literal')}) IS NULL"""

INTERFACE_LEVEL_SHIFTS_SQL = f"""WITH {PACKET_SAMPLES_CTE},
  valid AS (SELECT * FROM packet_samples WHERE pkts IS NOT NULL AND interface IS NOT NULL),
  overall AS (SELECT interface, quantile_cont(pkts, 0.5) AS overall_median FROM valid GROUP BY interface),
  spread AS (SELECT interface, overall_median, quantile_cont(abs(pkts - overall_median), 0.5) AS overall_mad
             FROM valid JOIN overall USING (interface) GROUP BY interface, overall_median),
  days AS (SELECT interface, epoch_us(event_time) // 86400000000 AS day_number, count(*) AS samples,
                  quantile_cont(pkts, 0.5) AS period_median
           FROM valid WHERE event_time IS NOT NULL GROUP BY interface, day_number)
SELECT interface, CAST(make_timestamp(day_number * 86400000000) AS DATE) AS day, samples, period_median,
       overall_median, overall_mad, period_median - overall_median AS shift,
       abs(period_median - overall_median) >= 3 * overall_mad AND overall_mad > 0 AS shifted
FROM days JOIN spread USING (interface)"""

ORACLES: dict[str, str] = {
    "parse_packet_samples": PARSE_PACKET_SAMPLES_SQL,
    "parse_cpu_samples": PARSE_CPU_SAMPLES_SQL,
    "global_median": GLOBAL_MEDIAN_SQL,
    "global_mad": GLOBAL_MAD_SQL,
    "robust_scores": ROBUST_SCORES_SQL,
    "packet_outlier_alerts": PACKET_OUTLIER_ALERTS_SQL,
    "byte_outlier_alerts": BYTE_OUTLIER_ALERTS_SQL,
    "cpu_outlier_alerts": CPU_OUTLIER_ALERTS_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "excess_over_median": EXCESS_OVER_MEDIAN_SQL,
    "source_median_mad": SOURCE_MEDIAN_MAD_SQL,
    "source_outlier_alerts": SOURCE_OUTLIER_ALERTS_SQL,
    "sample_time_windows": SAMPLE_TIME_WINDOWS_SQL,
    "tumbling_count": TUMBLING_COUNT_SQL,
    "sliding_median": SLIDING_MEDIAN_SQL,
    "host_baseline_levels": HOST_BASELINE_LEVELS_SQL,
    "current_interface_baselines": CURRENT_INTERFACE_BASELINES_SQL,
    "redelivery_counts": REDELIVERY_COUNTS_SQL,
    "topic_subscription": TOPIC_SUBSCRIPTION_SQL,
    "parse_plugin_samples": PARSE_PLUGIN_SAMPLES_SQL,
    "plugin_outlier_alerts": PLUGIN_OUTLIER_ALERTS_SQL,
    "envelope_baseline_check": ENVELOPE_BASELINE_CHECK_SQL,
    "interface_baseline_lookup": INTERFACE_BASELINE_LOOKUP_SQL,
    "configured_vs_observed_baseline": CONFIGURED_VS_OBSERVED_BASELINE_SQL,
    "cpu_source_outlier_alerts": CPU_SOURCE_OUTLIER_ALERTS_SQL,
    "source_k_mad_outliers": SOURCE_K_MAD_OUTLIERS_SQL,
    "cpu_window_outliers": CPU_WINDOW_OUTLIERS_SQL,
    "packet_window_outliers": PACKET_WINDOW_OUTLIERS_SQL,
    "window_stddev": WINDOW_STDDEV_SQL,
    "volatile_sources": VOLATILE_SOURCES_SQL,
    "window_median_deviation": WINDOW_MEDIAN_DEVIATION_SQL,
    "late_sample_counts": LATE_SAMPLE_COUNTS_SQL,
    "alert_counts_per_window": ALERT_COUNTS_PER_WINDOW_SQL,
    "source_alert_summary": SOURCE_ALERT_SUMMARY_SQL,
    "payload_quarantine": PAYLOAD_QUARANTINE_SQL,
    "interface_level_shifts": INTERFACE_LEVEL_SHIFTS_SQL,
}
