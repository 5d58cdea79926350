-- needs: activation_latency
SELECT cohort, user_id, label FROM activation_latency
