SELECT file_path, element_index, file_name, load_timestamp,
    element ->> 'asset_id' AS asset_id,
    element ->> 'asset_name' AS asset_name,
    element ->> 'asset_type' AS asset_type,
    nullif((element -> 'asset_name_secondary')::VARCHAR, 'null') AS asset_name_secondary,
    element ->> 'ip_address' AS ip_address,
    nullif((element -> 'ip_address_secondary')::VARCHAR, 'null') AS ip_address_secondary,
    nullif((element -> 'asset_groups')::VARCHAR, 'null') AS asset_groups,
    element ->> 'scan_date' AS scan_date,
    try_cast(element ->> 'scan_date_timestamp' AS DECIMAL(38, 0)) AS scan_date_timestamp,
    element ->> 'operating_system_name' AS operating_system_name,
    element ->> 'operating_system_version' AS operating_system_version,
    element ->> 'operating_system_features' AS operating_system_features,
    element ->> 'mac_address' AS mac_address,
    try_cast(element ->> 'finding_count_critical' AS DECIMAL(38, 0)) AS finding_count_critical,
    try_cast(element ->> 'finding_count_high' AS DECIMAL(38, 0)) AS finding_count_high,
    try_cast(element ->> 'finding_count_medium' AS DECIMAL(38, 0)) AS finding_count_medium,
    try_cast(element ->> 'finding_count_low' AS DECIMAL(38, 0)) AS finding_count_low,
    try_cast(element ->> 'finding_count_informational' AS DECIMAL(38, 0))
        AS finding_count_informational,
    try_cast(element ->> 'finding_count_pass' AS DECIMAL(38, 0)) AS finding_count_pass,
    try_cast(element ->> 'finding_count_fail' AS DECIMAL(38, 0)) AS finding_count_fail,
    try_cast(element ->> 'finding_vulnerability_score' AS DECIMAL(38, 0))
        AS finding_vulnerability_score,
    try_cast(element ->> 'asset_base_risk_score' AS DECIMAL(38, 0)) AS asset_base_risk_score,
    CASE WHEN json_type(element -> 'asset_public') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (element ->> 'asset_public')::DOUBLE <> 0
        ELSE CASE lower(element ->> 'asset_public')
            WHEN 'true' THEN true WHEN 'false' THEN false END
    END AS asset_public,
    element ->> 'asset_criticality' AS asset_criticality,
    try_cast(element ->> 'asset_data_sensitivity_score' AS DECIMAL(38, 0))
        AS asset_data_sensitivity_score,
    try_cast(element ->> 'asset_complianced_score' AS DECIMAL(38, 0)) AS asset_complianced_score,
    try_cast(element ->> 'asset_criticality_score' AS DECIMAL(38, 0)) AS asset_criticality_score,
    element ->> 'image_config' AS image_config,
    element ->> 'image_config_digest' AS image_config_digest,
    element ->> 'image_manifest' AS image_manifest,
    element ->> 'image_manifest_digest' AS image_manifest_digest,
    nullif((element -> 'image_secondary_registries')::VARCHAR, 'null')
        AS image_secondary_registries,
    nullif((element -> 'image_tags')::VARCHAR, 'null') AS image_tags,
    element ->> 'image_registry' AS image_registry,
    element ->> 'image_repo' AS image_repo,
    element ->> 'image_distro' AS image_distro,
    element ->> 'image_platform_os' AS image_platform_os,
    nullif((element -> 'image_platform_os_features')::VARCHAR, 'null')
        AS image_platform_os_features,
    element ->> 'image_platform_os_version' AS image_platform_os_version,
    element ->> 'image_platform_arch' AS image_platform_arch,
    nullif((element -> 'image_platform_arch_features')::VARCHAR, 'null')
        AS image_platform_arch_features,
    element ->> 'image_platform_arch_variant' AS image_platform_arch_variant,
    CASE WHEN json_type(element -> 'active') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (element ->> 'active')::DOUBLE <> 0
        ELSE CASE lower(element ->> 'active')
            WHEN 'true' THEN true WHEN 'false' THEN false END
    END AS active,
    nullif((element -> 'business_owners')::VARCHAR, 'null') AS business_owners,
    nullif((element -> 'owner_team')::VARCHAR, 'null') AS owner_team,
    nullif((element -> 'support_team')::VARCHAR, 'null') AS support_team,
    element ->> 'branch' AS branch,
    element ->> 'repo_url' AS repo_url,
    nullif((element -> 'asset_info')::VARCHAR, 'null') AS asset_info,
    element::VARCHAR AS full_payload
FROM ({{scanner_elements}})
WHERE feed = 'asset'
