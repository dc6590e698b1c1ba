"""Independent statements, in DuckDB SQL, for results that SQL states directly.

They read the raw collection tables (JSON documents as text) registered as
views named cores, responses, questions and question_totals.
"""

# Respondent rows of the users job: one per answer of a matched submission.
USERS = """
WITH c AS (
  SELECT displayName AS join_id, name AS consultation_id,
         TRY_CAST(json_extract(questions_metadata, '$.caseId') AS BIGINT) AS case_id
  FROM cores WHERE displayName IS NOT NULL
), r AS (
  SELECT public_consultation_id AS k,
         json_extract_string(_id, '$."$oid"') AS feedback_id,
         json_extract_string(user_info, '$.name') AS name,
         json_extract_string(user_info, '$.email') AS email,
         json_extract_string(user_info, '$.ind_type') AS user_type,
         json_extract_string(user_info, '$.countries') AS countries,
         questions_answers_list
  FROM responses WHERE public_consultation_id IS NOT NULL
), a AS (
  SELECT r.*, unnest(CAST(json_extract(questions_answers_list, '$[*]') AS JSON[])) AS el FROM r
)
SELECT CASE WHEN c.case_id = TRY_CAST(json_extract(a.el, '$.question_number') AS BIGINT)
            THEN json_extract_string(a.el, '$.answer_text') END AS userId,
       a.name AS name, a.email AS email,
       CASE WHEN json_valid(a.countries) AND json_type(a.countries) = 'OBJECT'
                 AND json_type(a.countries, '$.country') = 'VARCHAR'
            THEN json_extract_string(a.countries, '$.country') END AS country,
       c.consultation_id AS consultationId, a.feedback_id AS feedbackId, a.user_type AS userType
FROM a JOIN c ON a.k = c.join_id
"""

# Number of consultation documents.
COUNT_CONSULTATIONS = "SELECT CAST(count(*) AS BIGINT) AS consultations FROM cores"

# Consultation groups: sets times links, an empty links array giving one unlinked row per set.
CONSULTATION_LINK_GROUPS = """
WITH s AS (
  SELECT displayName, name, type, questions_metadata, links,
         unnest(CAST(json_extract(sets, '$[*]') AS JSON[])) AS set_doc
  FROM cores WHERE links IS NOT NULL AND json_valid(links)
), l AS (
  SELECT s.*, CAST(json_extract(links, '$[*]') AS JSON[]) AS link_docs FROM s
), linked AS (
  SELECT displayName, name, type, questions_metadata, set_doc, unnest(link_docs) AS link_doc
  FROM l WHERE len(link_docs) > 0
), unlinked AS (
  SELECT displayName, name, type, questions_metadata, set_doc, CAST(NULL AS JSON) AS link_doc
  FROM l WHERE len(link_docs) = 0
), g AS (SELECT * FROM linked UNION ALL SELECT * FROM unlinked)
SELECT displayName AS joinId, name AS consultationId, type,
       CASE WHEN questions_metadata IS NULL OR json_type(questions_metadata) <> 'OBJECT' THEN NULL
            ELSE {'caseId': TRY_CAST(json_extract(questions_metadata, '$.caseId') AS BIGINT)} END AS questions_metadata,
       TRY_CAST(json_extract(set_doc, '$.order') AS BIGINT) AS "order",
       TRY_CAST(json_extract(link_doc, '$.parentId') AS BIGINT) AS linkedQuestionId
FROM g
"""

# Joined response rows (before unnesting) whose group has no linked question.
COUNT_UNLINKED = """
WITH g AS (
  SELECT displayName AS k, len(CAST(json_extract(sets, '$[*]') AS JSON[])) AS n_sets
  FROM cores
  WHERE displayName IS NOT NULL AND links IS NOT NULL AND json_valid(links)
    AND json_array_length(links) = 0
)
SELECT CAST(coalesce(sum(g.n_sets), 0) AS BIGINT) AS unlinked
FROM responses r JOIN g ON r.public_consultation_id = g.k
"""

# Raw open-question flags and their treatment by the exact comparison.
FLAG_VALUE_AUDIT = """
SELECT is_open AS value, CAST(count(*) AS BIGINT) AS "rows",
       CASE WHEN is_open = 'true' THEN 'open' ELSE 'closed' END AS treatedAs,
       coalesce(is_open IN ('true', 'false'), false) AS canonical
FROM questions GROUP BY is_open
"""

# (submission id, modified_at) pairs held by more than one row.
DUPLICATE_RESPONSES = """
SELECT json_extract_string(_id, '$."$oid"') AS feedbackId, modified_at, CAST(count(*) AS BIGINT) AS copies
FROM responses GROUP BY 1, 2 HAVING count(*) > 1
"""

# Stated feedback totals against distinct submissions present.
FEEDBACK_COUNT_RECONCILIATION = """
WITH n AS (
  SELECT public_consultation_id AS k, count(DISTINCT json_extract_string(_id, '$."$oid"')) AS counted
  FROM responses WHERE public_consultation_id IS NOT NULL GROUP BY 1
)
SELECT c.name AS consultationId, c.totalFeedbacks AS stated,
       CAST(coalesce(n.counted, 0) AS BIGINT) AS counted,
       CAST(coalesce(n.counted, 0) - c.totalFeedbacks AS BIGINT) AS difference
FROM cores c LEFT JOIN n ON c.displayName = n.k
"""

# Consultations no submission points to.
CONSULTATIONS_WITHOUT_RESPONSES = """
SELECT name AS consultationId, displayName AS alias,
       CASE WHEN displayName IS NULL THEN 'null_key' ELSE 'no_responses' END AS reason
FROM cores c
WHERE displayName IS NULL
   OR NOT EXISTS (SELECT 1 FROM responses r WHERE r.public_consultation_id = c.displayName)
"""

# Latest submissions per consultation by the language of their open answers.
LANGUAGE_MIX = """
WITH l AS (
  SELECT * FROM (
    SELECT *, json_extract_string(_id, '$."$oid"') AS feedback_id,
           row_number() OVER (PARTITION BY json_extract_string(_id, '$."$oid"') ORDER BY modified_at DESC) AS rn
    FROM responses) WHERE rn = 1
), m AS (
  SELECT c.name AS consultationId,
         CASE WHEN lower(trim(l.open_answers_language)) IS NULL OR lower(trim(l.open_answers_language)) = ''
              THEN 'unknown' ELSE lower(trim(l.open_answers_language)) END AS language,
         l.feedback_id
  FROM l JOIN cores c ON l.public_consultation_id = c.displayName
), g AS (
  SELECT consultationId, language, CAST(count(DISTINCT feedback_id) AS BIGINT) AS submissions
  FROM m GROUP BY 1, 2
)
SELECT consultationId, language, submissions,
       submissions / sum(submissions) OVER (PARTITION BY consultationId) AS share
FROM g
"""

# People submitting more than once to the same consultation.
REPEAT_RESPONDENTS = """
WITH l AS (
  SELECT * FROM (
    SELECT *, json_extract_string(_id, '$."$oid"') AS feedback_id,
           row_number() OVER (PARTITION BY json_extract_string(_id, '$."$oid"') ORDER BY modified_at DESC) AS rn
    FROM responses) WHERE rn = 1
), e AS (
  SELECT public_consultation_id AS consultationKey,
         lower(trim(json_extract_string(user_info, '$.email'))) AS email, feedback_id, submitted_at
  FROM l WHERE public_consultation_id IS NOT NULL
)
SELECT consultationKey, email, CAST(count(DISTINCT feedback_id) AS BIGINT) AS submissions,
       min(submitted_at) AS firstSubmitted, max(submitted_at) AS lastSubmitted
FROM e WHERE email IS NOT NULL AND email <> ''
GROUP BY 1, 2 HAVING count(DISTINCT feedback_id) >= 2
"""

# Latest version of every submission, and its answer elements (shared by the statements below).
_LATEST = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, json_extract_string(_id, '$."$oid"') AS feedback_id,
           row_number() OVER (PARTITION BY json_extract_string(_id, '$."$oid"') ORDER BY modified_at DESC) AS rn
    FROM responses) WHERE rn = 1
), elements AS (
  SELECT feedback_id, public_consultation_id AS k, submitted_at,
         unnest(CAST(json_extract(questions_answers_list, '$[*]') AS JSON[])) AS el
  FROM latest
), answers AS (
  SELECT feedback_id, k, submitted_at,
         TRY_CAST(json_extract(el, '$.question_number') AS BIGINT) AS qn,
         json_extract_string(el, '$.answer_text') AS answer_text,
         json_extract_string(el, '$.nameAttachment') AS attachment,
         json_extract_string(el, '$.main_sentiment_en.type') AS sentiment_type,
         TRY_CAST(json_extract(el, '$.main_sentiment_en.score') AS DOUBLE) AS sentiment_score
  FROM elements
), flags AS (
  SELECT public_consultation_id AS k, question_number AS qn, bool_or(coalesce(is_open = 'true', false)) AS is_open
  FROM questions WHERE public_consultation_id IS NOT NULL GROUP BY 1, 2
)
"""

# Submissions whose latest version points to no known consultation.
ORPHAN_RESPONSES = "WITH" + _LATEST + """
, copies AS (
  SELECT json_extract_string(_id, '$."$oid"') AS feedback_id, count(*) AS n FROM responses GROUP BY 1
)
SELECT l.feedback_id AS feedbackId, l.public_consultation_id AS consultationKey,
       CASE WHEN l.public_consultation_id IS NULL THEN 'null_key' ELSE 'unknown_key' END AS reason,
       CAST(c.n AS BIGINT) AS "rows"
FROM latest l JOIN copies c ON l.feedback_id = c.feedback_id
WHERE l.public_consultation_id IS NULL
   OR l.public_consultation_id NOT IN (SELECT displayName FROM cores WHERE displayName IS NOT NULL)
"""

# Questions no latest submission of their consultation answered.
UNANSWERED_QUESTIONS = "WITH" + _LATEST + """
SELECT f.k AS consultationKey, f.qn AS questionId, f.is_open AS isOpen
FROM flags f
WHERE NOT EXISTS (SELECT 1 FROM answers a WHERE a.k = f.k AND a.qn = f.qn)
"""

# Answers to question numbers their consultation does not define.
ANSWERS_WITHOUT_QUESTION = "WITH" + _LATEST + """
SELECT a.k AS consultationKey, a.qn AS questionId, CAST(count(*) AS BIGINT) AS answers,
       CAST(count(DISTINCT a.feedback_id) AS BIGINT) AS submissions
FROM answers a
WHERE a.k IN (SELECT k FROM flags)
  AND NOT EXISTS (SELECT 1 FROM flags f WHERE f.k = a.k AND f.qn = a.qn)
GROUP BY 1, 2
"""

# E-mail addresses that submitted to more than one consultation.
CROSS_CONSULTATION_RESPONDENTS = "WITH" + _LATEST + """
, e AS (
  SELECT lower(trim(json_extract_string(user_info, '$.email'))) AS email, public_consultation_id AS k, feedback_id
  FROM latest
)
SELECT email, CAST(count(DISTINCT k) AS BIGINT) AS consultations,
       CAST(count(DISTINCT feedback_id) AS BIGINT) AS submissions
FROM e WHERE email IS NOT NULL AND email <> ''
GROUP BY 1 HAVING count(DISTINCT k) >= 2
"""

# Every attached file of the latest submissions with its storage paths.
ATTACHMENT_MANIFEST = "WITH" + _LATEST + """
, files AS (SELECT DISTINCT feedback_id, qn, attachment, k FROM answers WHERE attachment IS NOT NULL)
SELECT feedback_id AS feedbackId, qn AS questionId, attachment AS fileName, k AS consultationKey,
       'attachments/' || k || '/999999/UploadedFiles/no-feedback-id/' || attachment AS originalFilePath,
       'attachments/' || k || '/999999/ExtractedFiles/no-feedback-id/' || attachment AS extractedFilePath,
       'attachments/' || k || '/999999/TranslatedFiles/no-feedback-id/' || attachment AS englishTextFilePath
FROM files
"""

# Labelled answers per sentiment class and mean score, per question.
SENTIMENT_BY_QUESTION = "WITH" + _LATEST + """
, s AS (
  SELECT k, qn, sentiment_type IS NOT NULL AS labelled, lower(trim(sentiment_type)) AS kind, sentiment_score
  FROM answers WHERE k IS NOT NULL
), g AS (
  SELECT k AS consultationKey, qn AS questionId,
         CAST(count(*) FILTER (WHERE labelled) AS BIGINT) AS labelled,
         CAST(count(*) FILTER (WHERE labelled AND kind = 'positive') AS BIGINT) AS positive,
         CAST(count(*) FILTER (WHERE labelled AND kind = 'negative') AS BIGINT) AS negative,
         CAST(count(*) FILTER (WHERE labelled AND kind = 'neutral') AS BIGINT) AS neutral,
         avg(CASE WHEN labelled THEN sentiment_score END) AS meanScore
  FROM s GROUP BY 1, 2
)
SELECT consultationKey, questionId, labelled, positive, negative, neutral,
       labelled - positive - negative - neutral AS other, meanScore
FROM g WHERE labelled > 0
"""

# Precomputed keywords rolled up per consultation with weight and rank.
_KEYWORDS = """
kw AS (
  SELECT public_consultation_id AS k, question_number AS qn,
         unnest(CAST(json_extract(total_answers, '$.main_keywords_en[*]') AS JSON[])) AS item
  FROM question_totals
), lemmas AS (
  SELECT k, qn, lower(trim(json_extract_string(item, '$.lemmatized'))) AS lemma,
         coalesce(TRY_CAST(json_extract(item, '$.lemma_count') AS BIGINT), 0) AS weight
  FROM kw
)
"""

KEYWORD_ROLLUP = "WITH" + _KEYWORDS + """
, g AS (
  SELECT k AS consultationKey, lemma, CAST(sum(weight) AS BIGINT) AS total,
         CAST(count(DISTINCT qn) AS BIGINT) AS questions
  FROM lemmas WHERE k IS NOT NULL AND lemma IS NOT NULL AND lemma <> '' GROUP BY 1, 2
)
SELECT consultationKey, lemma, total, questions,
       CAST(rank() OVER (PARTITION BY consultationKey ORDER BY total DESC) AS INTEGER) AS rank
FROM g
"""

# The hundred most weighted keywords over all consultations, ties kept.
TOP_KEYWORDS = "WITH" + _KEYWORDS + """
, g AS (
  SELECT lemma, CAST(sum(weight) AS BIGINT) AS total, CAST(count(DISTINCT k) AS BIGINT) AS consultations
  FROM lemmas WHERE lemma IS NOT NULL AND lemma <> '' GROUP BY 1
), r AS (SELECT *, CAST(rank() OVER (ORDER BY total DESC) AS INTEGER) AS rank FROM g)
SELECT lemma, total, consultations, rank FROM r WHERE rank <= 100
"""

# Per-consultation overview of the latest submissions and questions.
CONSULTATION_SUMMARY = "WITH" + _LATEST + """
, per_key AS (
  SELECT public_consultation_id AS k, count(*) AS submissions,
         sum(coalesce(json_array_length(questions_answers_list), 0)) AS answers,
         count(DISTINCT nullif(lower(trim(json_extract_string(user_info, '$.email'))), '')) AS respondents,
         min(submitted_at) AS first_submission, max(submitted_at) AS last_submission
  FROM latest WHERE public_consultation_id IS NOT NULL GROUP BY 1
), attached AS (
  SELECT k, count(*) AS attachments FROM answers WHERE attachment IS NOT NULL AND k IS NOT NULL GROUP BY 1
), mix AS (
  SELECT k, count(*) FILTER (WHERE is_open) AS open_questions, count(*) FILTER (WHERE NOT is_open) AS closed_questions
  FROM flags GROUP BY 1
)
SELECT c.name AS consultationId,
       CAST(coalesce(p.submissions, 0) AS BIGINT) AS submissions,
       CAST(coalesce(p.answers, 0) AS BIGINT) AS answers,
       CAST(coalesce(m.open_questions, 0) AS BIGINT) AS openQuestions,
       CAST(coalesce(m.closed_questions, 0) AS BIGINT) AS closedQuestions,
       CAST(coalesce(p.respondents, 0) AS BIGINT) AS respondents,
       CAST(coalesce(a.attachments, 0) AS BIGINT) AS attachments,
       p.first_submission AS firstSubmission, p.last_submission AS lastSubmission
FROM cores c
LEFT JOIN per_key p ON p.k = c.displayName
LEFT JOIN attached a ON a.k = c.displayName
LEFT JOIN mix m ON m.k = c.displayName
"""

# Closed questions: (key, number) with a key and no row flagged exactly 'true'.
_CLOSED_COUNTS = "WITH" + _LATEST + """
, closed AS (SELECT k, qn FROM flags WHERE NOT is_open)
, counts AS (
  SELECT a.k AS consultationKey, a.qn AS questionId, a.answer_text AS answer, count(*) AS answers
  FROM answers a JOIN closed c ON a.k = c.k AND a.qn = c.qn
  GROUP BY 1, 2, 3
)
"""

# Count and share of every answer option of every closed question.
CLOSED_ANSWER_DISTRIBUTION = _CLOSED_COUNTS + """
SELECT consultationKey, questionId, answer, CAST(answers AS BIGINT) AS answers,
       answers / sum(answers) OVER (PARTITION BY consultationKey, questionId) AS share
FROM counts
"""

# The three most frequent options of every closed question, ties kept.
TOP_ANSWERS_PER_QUESTION = _CLOSED_COUNTS + """
, ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY consultationKey, questionId ORDER BY answers DESC) AS INTEGER) AS rank
  FROM counts
)
SELECT consultationKey, questionId, answer, CAST(answers AS BIGINT) AS answers, rank FROM ranked WHERE rank <= 3
"""

# Latest submissions per consultation by respondent type.
RESPONDENT_TYPE_MIX = "WITH" + _LATEST + """
, m AS (
  SELECT c.name AS consultationId,
         coalesce(nullif(lower(trim(json_extract_string(l.user_info, '$.ind_type'))), ''), 'unknown') AS userType,
         l.feedback_id
  FROM latest l JOIN cores c ON l.public_consultation_id = c.displayName
), g AS (
  SELECT consultationId, userType, CAST(count(DISTINCT feedback_id) AS BIGINT) AS submissions FROM m GROUP BY 1, 2
)
SELECT consultationId, userType, submissions,
       submissions / sum(submissions) OVER (PARTITION BY consultationId) AS share
FROM g
"""

# The twenty consultations with the most distinct submissions, ties kept.
TOP_CONSULTATIONS = """
WITH n AS (
  SELECT public_consultation_id AS k, count(DISTINCT json_extract_string(_id, '$."$oid"')) AS submissions
  FROM responses WHERE public_consultation_id IS NOT NULL GROUP BY 1
), c AS (
  SELECT cores.name AS consultationId, cores.displayName AS alias, CAST(coalesce(n.submissions, 0) AS BIGINT) AS submissions
  FROM cores LEFT JOIN n ON n.k = cores.displayName
), r AS (SELECT *, CAST(rank() OVER (ORDER BY submissions DESC) AS INTEGER) AS rank FROM c)
SELECT consultationId, alias, submissions, rank FROM r WHERE rank <= 20
"""

# Consultations owned and distinct submissions received, per owner.
OWNER_WORKLOAD = """
WITH o AS (
  SELECT name, displayName, trim(unnest(owners)) AS owner FROM cores
), owned AS (SELECT * FROM o WHERE owner IS NOT NULL AND owner <> '')
, ids AS (
  SELECT DISTINCT public_consultation_id AS k, json_extract_string(_id, '$."$oid"') AS feedback_id
  FROM responses WHERE public_consultation_id IS NOT NULL
), counted AS (
  SELECT owned.owner, count(DISTINCT ids.feedback_id) AS submissions
  FROM owned JOIN ids ON ids.k = owned.displayName GROUP BY 1
)
SELECT owned.owner AS owner, CAST(count(DISTINCT owned.name) AS BIGINT) AS consultations,
       CAST(coalesce(any_value(counted.submissions), 0) AS BIGINT) AS submissions
FROM owned LEFT JOIN counted ON counted.owner = owned.owner
GROUP BY owned.owner
"""

# Share of each consultation's latest submissions that answered each question.
QUESTION_ANSWER_RATE = "WITH" + _LATEST + """
, per_key AS (SELECT public_consultation_id AS k, count(*) AS submissions FROM latest GROUP BY 1)
, answered AS (
  SELECT k, qn, count(DISTINCT feedback_id) AS answered FROM answers
  WHERE answer_text IS NOT NULL AND regexp_replace(answer_text, '[\\s\\p{Z}]+', '', 'g') <> ''
  GROUP BY 1, 2
)
SELECT f.k AS consultationKey, f.qn AS questionId,
       CAST(coalesce(p.submissions, 0) AS BIGINT) AS submissions,
       CAST(coalesce(a.answered, 0) AS BIGINT) AS answered,
       CASE WHEN coalesce(p.submissions, 0) > 0 THEN coalesce(a.answered, 0) / p.submissions END AS rate
FROM flags f
LEFT JOIN per_key p ON p.k = f.k
LEFT JOIN answered a ON a.k = f.k AND a.qn = f.qn
"""
