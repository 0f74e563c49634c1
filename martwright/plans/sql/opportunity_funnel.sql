WITH owner AS (SELECT application_id, opportunity_id FROM (SELECT application_id, opportunity_id, row_number() OVER (
    PARTITION BY application_id ORDER BY coalesce(modified_at, created_at) DESC, modified_at IS NOT NULL DESC, status DESC,
      opportunity_id DESC) AS rn
  FROM onboarding_applications WHERE opportunity_id IS NOT NULL) WHERE rn = 1),
stages AS (SELECT application_id, bool_or(status = 'In Progress' AND modified_at IS NOT NULL) AS reviewed,
    bool_or(merchant_account_id IS NOT NULL) AS onboarded FROM onboarding_applications GROUP BY application_id),
reached AS (SELECT opportunity_id, bool_or(reviewed) AS reviewed, bool_or(onboarded) AS onboarded
  FROM owner JOIN stages USING (application_id) GROUP BY opportunity_id)
SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS opportunity_month, o.lead_source_bucket, count(*) AS opportunities,
  count(r.opportunity_id) AS applied, count(*) FILTER (WHERE r.reviewed) AS reviewed, count(*) FILTER (WHERE r.onboarded) AS onboarded,
  count(*) FILTER (WHERE r.onboarded) / count(*) AS onboarded_share
FROM dim_opportunity o LEFT JOIN reached r USING (opportunity_id) GROUP BY 1, 2
