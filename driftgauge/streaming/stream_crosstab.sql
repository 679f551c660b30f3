SELECT * EXCLUDE (rn1) FROM transitions
WHERE rn1 = 1 AND variable IN ('hh_income_band', 'hh_life_stage', 'ind_channel', 'ind_email_opt_in', 'ind_engagement',
                               'ind_loyalty_tier')
