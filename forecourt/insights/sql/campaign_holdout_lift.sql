-- needs: first_activation
SELECT
    campaign_date,
    count(*) FILTER (WHERE arm = 'mailed') AS mailed_users,
    count(*) FILTER (WHERE arm = 'mailed' AND responded) AS mailed_responses,
    count(*) FILTER (WHERE arm = 'holdout') AS holdout_users,
    count(*) FILTER (WHERE arm = 'holdout' AND responded) AS holdout_responses,
    count(*) FILTER (WHERE arm IS NULL) AS excluded_users,
    mailed_responses / nullif(mailed_users, 0) - holdout_responses / nullif(holdout_users, 0) AS lift,
    sqrt(
        mailed_responses * (mailed_users - mailed_responses) / nullif(mailed_users, 0) ** 3
        + holdout_responses * (holdout_users - holdout_responses) / nullif(holdout_users, 0) ** 3
    ) AS lift_se,
    lift * mailed_users AS extra_activations
FROM (
    SELECT
        campaign_date,
        CASE WHEN count(DISTINCT arm) = 1 AND (activated_on < campaign_date) IS NOT TRUE THEN min(arm) END AS arm,
        activated_on - campaign_date BETWEEN 0 AND 13 AS responded
    FROM campaigns LEFT JOIN first_activation USING (user_id)
    WHERE user_id IS NOT NULL AND campaign_date IS NOT NULL AND arm IN ('mailed', 'holdout')
    GROUP BY campaign_date, user_id, activated_on
)
GROUP BY campaign_date
